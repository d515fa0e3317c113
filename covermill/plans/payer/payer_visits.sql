SELECT population_id, source_description, payer, month, medical_member_months, medical_paid_pmpm,
       accountable_provider_visit_count, non_specialist_visit_count, specialist_visit_count
FROM (${payer_metrics})
