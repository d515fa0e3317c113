WITH valid AS (${valid_changes}),
changed AS (
    FROM member_months
    ANTI JOIN valid USING (population_id, claim_source_description, empi_id, month_date_id,
                           enrollment_source_description, benefit_type)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, action, loaded_at, slot)
    FROM valid
    QUALIFY change_id = max(change_id) OVER (PARTITION BY slot) AND action = 'upsert'
), touched AS (
    SELECT population_id, claim_source_description AS source_description, month_date_id,
           max(CASE WHEN loaded_at < TIMESTAMPTZ '2001-01-01 00:00:00+00' THEN NULL
                    WHEN loaded_at < TIMESTAMPTZ '2001-04-01 00:00:00+00'
                        THEN TIMESTAMPTZ '2001-04-01 00:00:00+00'
                    ELSE TIMESTAMPTZ '2002-01-01 00:00:00+00' END) AS refreshed_at
    FROM valid
    GROUP BY ALL
)
SELECT metrics.* REPLACE (coalesce(refreshed_at, snapshot_dt_tm) AS snapshot_dt_tm)
FROM (WITH member_months AS (FROM changed) FROM (${claim_metrics})) AS metrics
LEFT JOIN touched USING (population_id, source_description, month_date_id)
