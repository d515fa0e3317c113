SELECT population_id, source_description,
       CASE WHEN population_id IS NULL OR source_description IS NULL
                 OR claim_id IS NULL OR empi_id IS NULL THEN 'null_key'
            WHEN known THEN 'other_person'
            ELSE 'unknown_claim' END AS cause,
       count(*) AS line_rows, count(DISTINCT claim_id) AS claim_count,
       coalesce(sum(paid_amount), 0)::DOUBLE AS paid_amount
FROM (
    FROM claim_lines ANTI JOIN claims USING (population_id, source_description, claim_id, empi_id)
)
LEFT JOIN (SELECT DISTINCT population_id, source_description, claim_id, true AS known FROM claims)
    USING (population_id, source_description, claim_id)
GROUP BY ALL
