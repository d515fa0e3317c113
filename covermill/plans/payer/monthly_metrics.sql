WITH stored AS (
    SELECT 'claim_metrics' AS table_name, population_id, source_description, snapshot_dt_tm,
           month_date_id::VARCHAR AS month, hdr_ttl_paid_med AS paid
    FROM (${claim_metrics})
    UNION ALL
    SELECT 'payer_metrics', population_id, source_description, snapshot_dt_tm, month::VARCHAR,
           medical_total_paid_amount
    FROM (${payer_metrics})
)
SELECT table_name, population_id, source_description, count(*) AS row_count,
       count(DISTINCT month) AS month_count, count(DISTINCT snapshot_dt_tm) AS snapshot_count,
       sum(paid::VARCHAR::DECIMAL(28, 2))::DOUBLE AS medical_paid
FROM stored
GROUP BY ALL
