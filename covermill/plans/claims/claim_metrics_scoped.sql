WITH scoped AS (${claims_in_scope})
FROM (
    WITH claims AS (FROM scoped)
    FROM (${claim_metrics})
)
