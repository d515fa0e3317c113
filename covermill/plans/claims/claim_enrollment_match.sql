WITH eligible AS (${eligible_member_months})
SELECT claim_id, claim_uid, population_id, source_description, empi_id, incurred_from_month_id,
       form_type, (matching_rows > 0)::INT AS member_enrolled_ind, matching_rows
FROM (${matched_claims})
