-- Exact line totals of every claim.
SELECT population_id, claim_id, empi_id, source_description,
       count(DISTINCT line_number) AS lines, sum(paid_amount) AS line_paid,
       sum(billed_amount) AS line_billed, sum(service_allowed_amount) AS line_allowed
FROM claim_lines
WHERE service_status IS DISTINCT FROM 'D'
GROUP BY ALL
