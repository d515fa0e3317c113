WITH dated AS (
    SELECT population_id, source_description, form_type,
           date_trunc('month', incurred_from_date)::DATE AS month, true AS delivered
    FROM claims
    WHERE form_type IN ('I', 'P', 'Rx')
), calendar AS (
    SELECT population_id, source_description, form_type,
           unnest(generate_series(min(month), max(month) + INTERVAL 6 MONTH, INTERVAL 1 MONTH))::DATE
               AS month
    FROM dated
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY population_id, source_description, form_type
), series AS (
    SELECT calendar.*, count(delivered) AS claim_rows
    FROM calendar LEFT JOIN dated USING (population_id, source_description, form_type, month)
    GROUP BY ALL
), compared AS (
    SELECT *, median(nullif(claim_rows, 0)) OVER before AS baseline_rows
    FROM series
    WINDOW before AS (
        PARTITION BY population_id, source_description, form_type ORDER BY month
        ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(nullif(claim_rows, 0)) OVER before >= 4
)
SELECT *, if(claim_rows < baseline_rows, 'drop', 'spike') AS finding
FROM compared
WHERE month <= (SELECT max(month) FROM compared WHERE claim_rows > 0)
  AND abs(claim_rows - baseline_rows) > greatest(baseline_rows / 4, 3 * sqrt(baseline_rows + 1))
