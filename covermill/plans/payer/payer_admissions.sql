SELECT population_id, source_description, payer, month, medical_member_months, medical_paid_pmpm,
       acute_admit_count, acute_days, acute_avg_los, er_admit_count
FROM (${payer_metrics})
