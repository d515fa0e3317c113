WITH eligible AS (${eligible_member_months}),
taken AS (${matched_claims}),
totals AS (
    FROM (${line_totals}) WHERE population_id = 'POP1' AND source_description IN ('SRC0', 'SRC1')
)
FROM (${claim_measures})
