WITH members AS (
    SELECT source_description, month_date_id, 1 AS member_enrolled_ind,
           count(DISTINCT empi_id) FILTER (medical) AS medical_member_months,
           nullif(medical_member_months, 0) AS divisor
    FROM (${payer_roster})
    WHERE month_date_id IS NOT NULL
    GROUP BY source_description, month_date_id
)
SELECT source_description, month_date_id, medical_member_months,
       12000 * acute_admit_count / divisor AS acute_admits_per_1000_mbr_yrs,
       12000 * acute_days / divisor AS acute_days_per_1000_mbr_yrs,
       12000 * er_admit_count / divisor AS er_admits_per_1000_mbr_yrs,
       12000 * accountable_provider_visit_count / divisor
           AS accountable_provider_visits_per_1000_mbr_yrs,
       12000 * non_specialist_visit_count / divisor AS non_specialist_visits_per_1000_mbr_yrs,
       12000 * specialist_visit_count / divisor AS specialist_visits_per_1000_mbr_yrs
FROM members
LEFT JOIN (${admission_rollup}) USING (source_description, month_date_id, member_enrolled_ind)
LEFT JOIN (${encounter_rollup}) USING (source_description, month_date_id, member_enrolled_ind)
