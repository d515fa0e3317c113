WITH touching AS (
    FROM claims WHERE loaded_at >= TIMESTAMPTZ '2001-01-01 00:00:00+00'
    UNION ALL
    FROM claims
    SEMI JOIN (FROM claim_lines WHERE loaded_at >= TIMESTAMPTZ '2001-01-01 00:00:00+00')
        USING (population_id, source_description, empi_id, claim_id)
)
SELECT * REPLACE (
    if(EXISTS (
        FROM touching
        WHERE touching.population_id IS NOT DISTINCT FROM metrics.population_id
          AND touching.source_description IS NOT DISTINCT FROM metrics.source_description
          AND touching.incurred_from_month_id IS NOT DISTINCT FROM metrics.month_date_id
    ), TIMESTAMPTZ '2002-01-01 00:00:00+00', snapshot_dt_tm) AS snapshot_dt_tm
)
FROM (${claim_metrics}) AS metrics
