SELECT population_id, service_year,
       (row_number() OVER (cohort ORDER BY paid DESC, empi_id))::INT AS cost_rank,
       empi_id, claim_rows, paid::DOUBLE AS paid_amount,
       paid::DOUBLE / nullif(sum(paid) OVER cohort, 0)::DOUBLE AS cost_share
FROM (${member_year_costs})
WINDOW cohort AS (PARTITION BY population_id, service_year)
QUALIFY cost_rank <= 20
