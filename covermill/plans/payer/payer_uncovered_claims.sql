SELECT population_id, source_description, payer, month, medical_member_months, medical_paid_pmpm,
       claim_count_for_persons_with_no_coverage, claim_line_count_for_persons_with_no_coverage
FROM (${payer_metrics})
