SELECT DISTINCT population_id, enrollment_source_description, claim_source_description,
       benefit_type, month_date_id, empi_id
FROM (${eligible_roster})
WHERE population_id = 'POP1' AND claim_source_description IN ('SRC0', 'SRC1')
