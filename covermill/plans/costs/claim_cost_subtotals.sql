SELECT (3 - grouping(population_id) - grouping(source_description) - grouping(service_year))::INT
           AS detail_level,
       population_id, source_description, service_year, count(*) AS claim_rows,
       count(DISTINCT empi_id) AS claimants,
       coalesce(sum(total_paid_charge), 0)::DOUBLE AS paid_amount,
       coalesce(sum(total_billed_charge), 0)::DOUBLE AS billed_amount
FROM (SELECT *, year(incurred_from_date)::INT AS service_year FROM claims)
WHERE claim_status IS DISTINCT FROM 'D'
GROUP BY ROLLUP (population_id, source_description, service_year)
HAVING claim_rows > 0
