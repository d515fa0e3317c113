WITH sorted AS (
    SELECT source_description, form_type, year(incurred_from_date)::INT AS service_year,
           count(*) AS claim_rows, list_sort(list((paid_date - incurred_from_date)::INT)) AS days
    FROM claims
    WHERE claim_status IS DISTINCT FROM 'D' AND form_type IN ('I', 'P', 'Rx')
      AND paid_date >= incurred_from_date
    GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(claim_rows * 50 + 99) // 100] AS median_days,
       days[(claim_rows * 90 + 99) // 100] AS p90_days,
       days[(claim_rows * 99 + 99) // 100] AS p99_days, days[-1] AS longest_days
FROM sorted
