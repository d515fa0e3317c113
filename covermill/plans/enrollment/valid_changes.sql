-- The enrollment changes that name a whole slot and a known action.
SELECT *, (population_id, claim_source_description, empi_id, month_date_id,
           enrollment_source_description, benefit_type) AS slot
FROM enrollment_changes
WHERE action IN ('upsert', 'delete')
  AND COLUMNS('population_id|source_description|empi_id|month_date_id|benefit_type') IS NOT NULL
