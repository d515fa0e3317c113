WITH headers AS (SELECT *, incurred_from_month_id AS month_date_id FROM claims),
decided AS (
    SELECT population_id, source_description, month_date_id, true AS is_claim,
           claim_status = 'D' AS denied
    FROM headers
    UNION ALL
    SELECT population_id, source_description, month_date_id, false, service_status = 'D'
    FROM claim_lines
    JOIN (
        SELECT DISTINCT population_id, source_description, empi_id, claim_id, month_date_id
        FROM headers
    ) USING (population_id, source_description, empi_id, claim_id)
)
SELECT population_id, source_description, month_date_id,
       count(*) FILTER (is_claim) AS claim_rows,
       count(*) FILTER (is_claim AND denied) AS denied_claim_rows,
       denied_claim_rows / claim_rows AS claim_denial_rate,
       count(*) FILTER (NOT is_claim) AS line_rows,
       count(*) FILTER (NOT is_claim AND denied) AS denied_line_rows,
       denied_line_rows / nullif(line_rows, 0) AS line_denial_rate
FROM decided
GROUP BY population_id, source_description, month_date_id
