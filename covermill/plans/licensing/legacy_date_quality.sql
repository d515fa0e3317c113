SELECT legacy_table, count(*) AS row_count,
       count(*) FILTER (coalesce(recddt, '') = '') AS missing_rows,
       count(*) FILTER (recddt = '00000000') AS zero_rows, count(day) AS valid_rows,
       row_count - missing_rows - zero_rows - valid_rows AS malformed_rows,
       min(day) AS earliest_date, max(day) AS latest_date,
       count(DISTINCT pridno) FILTER (days > 1) AS conflicting_numbers
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY legacy_table, pridno) AS days
    FROM (${dated_records})
)
GROUP BY legacy_table
