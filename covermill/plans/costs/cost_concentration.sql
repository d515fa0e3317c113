WITH ranked AS (
    SELECT *, row_number() OVER (cohort ORDER BY paid DESC) AS place,
           count(*) OVER cohort AS claimants, sum(paid) OVER cohort AS total
    FROM (${member_year_costs})
    WINDOW cohort AS (PARTITION BY population_id, service_year)
)
SELECT population_id, service_year, top_percent, count(*) AS people,
       min(paid)::DOUBLE AS lowest_paid, sum(paid)::DOUBLE AS paid_amount,
       sum(paid)::DOUBLE / nullif(max(total), 0)::DOUBLE AS cost_share
FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS top_percent FROM ranked)
WHERE place <= ceil(claimants * top_percent / 100)
GROUP BY ALL
