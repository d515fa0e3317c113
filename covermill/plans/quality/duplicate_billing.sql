FROM (
    SELECT population_id, source_description, empi_id, form_type, incurred_from_date,
           total_billed_charge, count(DISTINCT claim_id) AS claim_count,
           min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id
    FROM claims
    WHERE claim_status IS DISTINCT FROM 'D' AND replaces_claim_id IS NULL
    GROUP BY ALL
)
WHERE claim_count > 1 AND total_billed_charge > 0 AND COLUMNS(*) IS NOT NULL
