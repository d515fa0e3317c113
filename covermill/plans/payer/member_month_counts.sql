SELECT population_id, source_description, payer, month_date_id,
       count(DISTINCT empi_id) FILTER (medical) AS medical_member_months,
       count(DISTINCT empi_id) FILTER (pharmacy) AS pharmacy_member_months
FROM (${payer_roster})
GROUP BY ALL
