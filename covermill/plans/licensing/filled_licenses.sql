-- The licenses after taking the earliest of the dates in the relation "offers".
SELECT licenses.* REPLACE (
    coalesce(chosen, received_date) AS received_date,
    if(chosen IS NULL, user_last_modified, 'tester') AS user_last_modified,
    if(chosen IS NULL, date_last_modified, TIMESTAMPTZ '2001-01-01 00:00:00+00')
        AS date_last_modified,
    if(chosen IS NULL, process_type, 'TEST_RUN') AS process_type
)
FROM licenses
LEFT JOIN (SELECT license_id, min(day) AS chosen FROM offers GROUP BY ALL) USING (license_id)
