WITH base AS (SELECT *, strftime(month, '%Y%m01')::INT AS month_date_id FROM (${payer_pmpm})),
stays AS (SELECT *, true AS found FROM (${admission_rollup}) WHERE member_enrolled_ind = 1),
visits AS (
    SELECT *, true AS found
    FROM (${encounter_rollup})
    WHERE member_enrolled_ind = 1 AND source_description IN ('SRC0', 'SRC1')
), uncovered AS (
    SELECT population_id, source_description, ${month_of_id} AS month, true AS found,
           total_med_claim_count + total_rx_claim_count AS claims,
           total_med_claim_line_count + total_rx_claim_line_count AS lines
    FROM (${claim_metrics})
    WHERE member_enrolled_ind = 0 AND source_description IN ('SRC0', 'SRC1')
)
SELECT base.* EXCLUDE (month_date_id) REPLACE (
    if(stays.found, stays.acute_admit_count, 0) AS acute_admit_count,
    if(stays.found, stays.acute_days, 0) AS acute_days,
    if(stays.found, stays.acute_avg_los, 0) AS acute_avg_los,
    if(stays.found, stays.er_admit_count, 0) AS er_admit_count,
    if(visits.found, visits.accountable_provider_visit_count, 0)
        AS accountable_provider_visit_count,
    if(visits.found, visits.non_specialist_visit_count, 0) AS non_specialist_visit_count,
    if(visits.found, visits.specialist_visit_count, 0) AS specialist_visit_count,
    if(uncovered.found, uncovered.claims, 0) AS claim_count_for_persons_with_no_coverage,
    if(uncovered.found, uncovered.lines, 0) AS claim_line_count_for_persons_with_no_coverage
)
FROM base
LEFT JOIN stays USING (population_id, source_description, month_date_id)
LEFT JOIN visits USING (population_id, source_description, month_date_id)
LEFT JOIN uncovered USING (population_id, source_description, month)
