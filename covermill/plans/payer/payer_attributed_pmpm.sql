WITH members AS (
    SELECT population_id, source_description, empi_id, month_date_id, min(payer) AS payer
    FROM (${payer_roster})
    WHERE medical AND empi_id IS NOT NULL AND month_date_id IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT source_description, payer, month_date_id, count(DISTINCT empi_id) AS member_months,
           count(form_type) AS claim_rows, coalesce(sum(total_paid_charge), 0) AS paid
    FROM members
    LEFT JOIN (FROM (${counted_claims}) WHERE benefit_group = 'med')
        USING (population_id, source_description, empi_id, month_date_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (paid), paid::DOUBLE AS paid_amount,
       sign(paid) * (((abs(paid) * 200)::HUGEINT + member_months) // (2 * member_months)) / 100
           AS paid_pmpm
FROM totals
