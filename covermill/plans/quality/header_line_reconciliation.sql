WITH headers AS (
    SELECT population_id, source_description, empi_id, claim_id, count(*) AS n,
           sum(total_paid_charge) AS paid
    FROM claims WHERE claim_status IS DISTINCT FROM 'D' GROUP BY ALL
), lines AS (
    SELECT population_id, source_description, empi_id, claim_id, count(*) AS n,
           sum(paid_amount) AS paid
    FROM claim_lines WHERE service_status IS DISTINCT FROM 'D' GROUP BY ALL
)
SELECT population_id, source_description, empi_id, claim_id,
       CASE WHEN lines.n IS NULL THEN 'no_lines'
            WHEN headers.n IS NULL THEN 'no_header'
            WHEN coalesce(headers.paid, 0) != coalesce(lines.paid, 0) THEN 'mismatch'
       END AS finding,
       coalesce(headers.n, 0) AS header_rows, coalesce(lines.n, 0) AS line_rows,
       coalesce(headers.paid, 0)::DOUBLE AS header_paid,
       coalesce(lines.paid, 0)::DOUBLE AS line_paid,
       (coalesce(headers.paid, 0) - coalesce(lines.paid, 0))::DOUBLE AS difference
FROM headers
FULL JOIN lines USING (population_id, source_description, empi_id, claim_id)
WHERE finding IS NOT NULL AND population_id IS NOT NULL AND source_description IS NOT NULL
  AND empi_id IS NOT NULL AND claim_id IS NOT NULL
