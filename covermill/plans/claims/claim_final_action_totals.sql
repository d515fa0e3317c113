WITH RECURSIVE latest AS (
    FROM claims
    QUALIFY claim_uid IS NULL OR 1 = row_number() OVER (
        PARTITION BY claim_uid
        ORDER BY loaded_at DESC, total_paid_charge DESC, claim_status DESC, incurred_from_date DESC,
                 claim_id DESC, population_id DESC, source_description DESC,
                 incurred_from_month_id DESC, replaces_claim_id DESC
    )
), numbered AS (
    SELECT *, [population_id, source_description] AS feed,
           claim_status IS DISTINCT FROM 'D' AS stands
    FROM latest
    WHERE COLUMNS('^(population_id|source_description|claim_id)') IS NOT NULL
), links AS (
    FROM numbered WHERE replaces_claim_id != claim_id
), neighbours AS (
    SELECT feed, unnest([claim_id, replaces_claim_id]) AS claim_id,
           unnest([replaces_claim_id, links.claim_id]) AS other
    FROM links
), connected AS (
    FROM neighbours
    UNION
    SELECT connected.feed, connected.claim_id, neighbours.other
    FROM connected
    JOIN neighbours ON neighbours.feed = connected.feed AND neighbours.claim_id = connected.other
), superseded AS (
    SELECT population_id, source_description, claim_id
    FROM numbered
    JOIN (SELECT feed, claim_id, min(other) AS chain FROM connected GROUP BY ALL)
        USING (feed, claim_id)
    LEFT JOIN (
        SELECT feed, replaces_claim_id AS claim_id, bool_or(stands) AS is_overruled
        FROM links
        GROUP BY ALL
    ) USING (feed, claim_id)
    WHERE stands
    GROUP BY population_id, source_description, claim_id, chain, is_overruled
    QUALIFY 1 < row_number() OVER (
        PARTITION BY population_id, source_description, chain
        ORDER BY is_overruled NULLS FIRST, bool_or(replaces_claim_id != claim_id) IS NOT TRUE,
                 max(loaded_at) DESC, claim_id DESC
    )
), staged AS (
    SELECT 'delivered' AS stage, * FROM claims
    UNION ALL
    SELECT 'current', * FROM latest
    UNION ALL
    SELECT 'final', * FROM latest
    ANTI JOIN superseded USING (population_id, source_description, claim_id)
)
SELECT population_id, source_description, incurred_from_month_id AS month_date_id,
       count(*) FILTER (stage = 'delivered') AS delivered_rows,
       coalesce(sum(total_paid_charge) FILTER (stage = 'delivered'), 0)::DOUBLE AS delivered_paid,
       count(*) FILTER (stage = 'current') AS current_rows,
       coalesce(sum(total_paid_charge) FILTER (stage = 'current'), 0)::DOUBLE AS current_paid,
       count(*) FILTER (stage = 'final') AS final_rows,
       coalesce(sum(total_paid_charge) FILTER (stage = 'final'), 0)::DOUBLE AS final_paid
FROM staged
WHERE claim_status IS DISTINCT FROM 'D'
GROUP BY ALL
