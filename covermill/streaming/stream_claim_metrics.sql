WITH row_counts AS (
    SELECT (population_id, source_description, incurred_from_month_id, member_enrolled_ind) AS cell,
           count(*) AS claim_rows
    FROM (${claim_enrollment_match})
    GROUP BY ALL
)
SELECT population_id, source_description, month_date_id, member_enrolled_ind, claim_rows,
       hdr_ttl_paid, hdr_ttl_billed, hdr_ttl_allowed, hdr_ttl_paid_med, hdr_ttl_paid_rx
FROM (${claim_metrics})
JOIN row_counts ON cell IS NOT DISTINCT FROM
    (population_id, source_description, month_date_id, member_enrolled_ind)
