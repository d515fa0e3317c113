WITH eligible AS (
    SELECT DISTINCT * EXCLUDE (payer_name, plan_name, month, cms_exclusion_ind)
    FROM (${eligible_roster})
),
taken AS (SELECT *, unnest(range(greatest(matching_rows, 1))) FROM (${matched_claims})),
totals AS (${line_totals})
FROM (${claim_measures})
