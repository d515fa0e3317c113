-- Every recent pharmacy claim with every recent professional claim of its person, or with nulls.
WITH recent AS (${trailing_claims})
SELECT source_description, population_id, fill.claim_uid AS rx_claim, empi_id,
       fill.incurred_from_date AS rx_incurred_from_date, visit.claim_uid AS visit_uid,
       (fill.incurred_from_date - visit.incurred_from_date)::INT AS gap
FROM (FROM recent WHERE form_type = 'Rx') AS fill
LEFT JOIN (FROM recent WHERE form_type = 'P') AS visit
    USING (population_id, source_description, empi_id)
