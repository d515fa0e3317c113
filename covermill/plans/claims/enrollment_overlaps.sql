WITH doubled AS (
    SELECT population_id, claim_source_description AS source_description, empi_id, month_date_id,
           benefit_group, count(*) AS enrollment_rows
    FROM (${eligible_member_months})
    JOIN (VALUES ('med', 'medical'), ('rx', 'pharm')) AS words (benefit_group, word)
      ON contains(lower(benefit_type), word)
    WHERE empi_id IS NOT NULL AND month_date_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT source_description, empi_id, month_date_id, benefit_group, enrollment_rows,
       count(form_type) AS claim_rows,
       coalesce(sum(total_paid_charge::DECIMAL(28, 2) * (enrollment_rows - 1)), 0)::DOUBLE
           AS overstated_paid
FROM doubled
LEFT JOIN (${counted_claims})
    USING (population_id, source_description, empi_id, month_date_id, benefit_group)
GROUP BY ALL
