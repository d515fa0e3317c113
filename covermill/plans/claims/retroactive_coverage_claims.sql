WITH paid AS MATERIALIZED (
    SELECT *, row_number() OVER () AS claim_row FROM (${counted_claims}) WHERE paid_date IS NOT NULL
), entries AS (
    SELECT *, 'upsert' AS action, TIMESTAMPTZ '-infinity' AS loaded_at FROM member_months
    UNION ALL BY NAME
    SELECT * EXCLUDE (slot) FROM (${valid_changes})
), in_force AS (
    -- The roster rows of each claim, once as known on its payment day and once in the end.
    SELECT claim_row, is_final,
           action = 'upsert' AND plan_name != 'PLAN_X' AND cms_exclusion_ind != 1
               AND contains(lower(benefit_type), benefit_word) AS covers
    FROM (SELECT *, unnest([false, true]) AS is_final FROM paid) AS claim
    JOIN entries USING (population_id, empi_id, month_date_id)
    WHERE claim_source_description = source_description
      AND (is_final OR entries.loaded_at < timezone('UTC', paid_date::TIMESTAMP))
    QUALIFY change_id IS NOT DISTINCT FROM max(change_id) OVER (
        PARTITION BY claim_row, is_final, enrollment_source_description, benefit_type
    )
), compared AS (
    SELECT claim_row, bool_or(is_final) AS covered_finally, bool_or(NOT is_final) AS covered_when_paid
    FROM in_force
    WHERE covers
    GROUP BY claim_row
)
SELECT claim_id, claim_uid, population_id, source_description, empi_id, incurred_from_month_id,
       form_type, paid_date, total_paid_charge,
       if(covered_finally, 'gained', 'lost') AS coverage_change
FROM paid JOIN compared USING (claim_row)
WHERE covered_finally != covered_when_paid
