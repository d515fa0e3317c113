WITH cells AS (
    FROM (
        SELECT source_description, COLUMNS([
            'claim_id', 'claim_uid', 'population_id', 'empi_id', 'form_type', 'claim_status',
            'incurred_from_date', 'paid_date', 'total_paid_charge',
            'adjudicated_payer_allowed_amount'
        ])::VARCHAR
        FROM claims
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_description))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY source_description, column_name, value) AS frequency
    FROM cells
)
SELECT source_description, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       max(frequency) AS top_value_count
FROM counted
GROUP BY ALL
