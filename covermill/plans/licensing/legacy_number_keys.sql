SELECT pridno, row_number() OVER (ORDER BY load_number, pridno) AS number_id, load_number
FROM (
    SELECT pridno, min(if(legacy_table = 'ag002', 1, 2)) AS load_number
    FROM legacy_records
    WHERE pridno IS NOT NULL
    GROUP BY pridno
)
