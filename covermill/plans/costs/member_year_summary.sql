WITH headers AS (
    SELECT *, year(incurred_from_date)::INT AS service_year FROM (${counted_claims})
), facts AS (
    SELECT population_id, empi_id, service_year, 1 AS header, benefit_group,
           total_paid_charge AS paid
    FROM headers
    UNION ALL BY NAME
    SELECT population_id, empi_id, year(month)::INT AS service_year, month(month) AS month
    FROM member_months
    UNION ALL BY NAME
    SELECT DISTINCT population_id, empi_id, service_year, source_description, claim_id, line_number
    FROM claim_lines
    JOIN headers USING (population_id, source_description, empi_id, claim_id)
    WHERE service_status IS DISTINCT FROM 'D'
)
SELECT population_id, empi_id, service_year, count(DISTINCT month) AS enrolled_months,
       count(header) AS claim_rows, count(line_number) AS service_lines,
       coalesce(sum(paid) FILTER (benefit_group = 'med'), 0)::DOUBLE AS medical_paid,
       coalesce(sum(paid) FILTER (benefit_group = 'rx'), 0)::DOUBLE AS pharmacy_paid
FROM facts
WHERE population_id IS NOT NULL AND empi_id IS NOT NULL AND service_year IS NOT NULL
GROUP BY ALL
