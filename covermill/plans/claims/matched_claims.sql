-- Counted claims with the number of rows of the relation "eligible" that cover them.
SELECT claim.*, (
    SELECT count(*)
    FROM eligible
    WHERE eligible.population_id = claim.population_id
      AND eligible.claim_source_description = claim.source_description
      AND eligible.empi_id = claim.empi_id
      AND eligible.month_date_id = claim.month_date_id
      AND contains(lower(eligible.benefit_type), claim.benefit_word)
) AS matching_rows
FROM (${counted_claims}) AS claim
