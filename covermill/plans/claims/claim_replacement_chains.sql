WITH RECURSIVE nodes AS (
    SELECT population_id, source_description, claim_id, min(replaces_claim_id) AS parent
    FROM claims
    WHERE population_id IS NOT NULL AND source_description IS NOT NULL AND claim_id IS NOT NULL
    GROUP BY ALL
), descent AS (
    -- Starts where chains end, and so never enters a cycle.
    SELECT population_id, source_description, claim_id,
           if(parent IS NULL, 'resolved', 'broken') AS outcome, claim_id AS root_claim_id,
           0 AS depth
    FROM nodes
    ANTI JOIN (SELECT population_id, source_description, claim_id AS parent FROM nodes)
        USING (population_id, source_description, parent)
    UNION ALL
    SELECT population_id, source_description, nodes.claim_id, outcome, root_claim_id, depth + 1
    FROM (SELECT * RENAME (claim_id AS parent) FROM descent)
    JOIN nodes USING (population_id, source_description, parent)
)
SELECT population_id, source_description, claim_id, coalesce(outcome, 'cycle') AS outcome,
       root_claim_id, depth
FROM nodes
LEFT JOIN descent USING (population_id, source_description, claim_id)
WHERE parent IS NOT NULL
