WITH covered AS (
    SELECT DISTINCT population_id, claim_source_description AS source_description, empi_id,
           date_trunc('month', month)::DATE AS month
    FROM member_months
    WHERE population_id IS NOT NULL AND claim_source_description IS NOT NULL
      AND empi_id IS NOT NULL AND month IS NOT NULL
), gaps AS (
    SELECT *, date_diff('month', lag(month) OVER person, month) - 1 AS gap
    FROM covered
    WINDOW person AS (PARTITION BY population_id, source_description, empi_id ORDER BY month)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS DISTINCT FROM 0) OVER person AS span
    FROM gaps
    WINDOW person AS (PARTITION BY population_id, source_description, empi_id ORDER BY month)
)
SELECT population_id, source_description, empi_id, min(month) AS start_month,
       max(month) AS end_month, count(*)::INT AS months,
       nullif(max(gap), 0)::INT AS gap_months_before
FROM numbered
GROUP BY population_id, source_description, empi_id, span
