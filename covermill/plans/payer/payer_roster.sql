-- The eligible enrollment that the payer reports count.
SELECT population_id, claim_source_description AS source_description, payer_name AS payer,
       month_date_id, empi_id, contains(lower(benefit_type), 'medical') AS medical,
       contains(lower(benefit_type), 'pharmacy') AS pharmacy
FROM (${eligible_roster})
WHERE population_id = 'POP1' AND claim_source_description IN ('SRC0', 'SRC1', 'SRC2')
