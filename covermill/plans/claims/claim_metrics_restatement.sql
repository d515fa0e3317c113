WITH sides AS (
    SELECT population_id, source_description, month_date_id,
           if(bool_or(early), 'restated', 'new') AS change_type,
           count(DISTINCT claim_id) FILTER (early) AS claims_before,
           count(DISTINCT claim_id) AS claims_after,
           coalesce(sum(total_paid_charge) FILTER (early), 0) AS was_paid,
           coalesce(sum(total_paid_charge), 0) AS is_paid
    FROM (SELECT *, paid_date <= DATE '2000-08-31' AS early FROM (${counted_claims}))
    WHERE paid_date <= DATE '2000-11-30'
    GROUP BY ALL
)
SELECT * EXCLUDE (was_paid, is_paid), was_paid::DOUBLE AS paid_before,
       is_paid::DOUBLE AS paid_after, (is_paid - was_paid)::DOUBLE AS paid_change
FROM sides
WHERE change_type = 'new' OR claims_before != claims_after OR was_paid != is_paid
