-- Every dated pharmacy claim once, and whether a visit of the past year supports it.
SELECT fill.*, EXISTS (
    FROM claims AS visit
    WHERE visit.form_type = 'P'
      AND visit.population_id = fill.population_id
      AND visit.source_description = fill.source_description
      AND visit.empi_id = fill.empi_id
      AND fill.incurred_from_date - visit.incurred_from_date BETWEEN 0 AND 365
) AS supported
FROM (
    SELECT DISTINCT population_id, source_description, claim_uid, empi_id, incurred_from_date
    FROM claims
    WHERE form_type = 'Rx' AND incurred_from_date IS NOT NULL
) AS fill
