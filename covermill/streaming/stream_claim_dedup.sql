SELECT claim_id, claim_uid, population_id, source_description, empi_id, claim_status,
       incurred_from_date, total_paid_charge, loaded_at
FROM (SELECT DISTINCT * FROM claims)
