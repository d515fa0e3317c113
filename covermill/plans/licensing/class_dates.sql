-- Every valid date that the legacy table of a license's class offers for it.
SELECT license_id, license_class_desc, legacy_table, pridno, day
FROM (SELECT *, lookup_number AS pridno FROM (${license_numbers}))
JOIN (
    VALUES ('Prod', 'ag002'), ('S Lines', 'el002'), ('Adjust', 'pa002')
) AS homes (license_class_desc, legacy_table) USING (license_class_desc)
JOIN (${dated_records}) USING (legacy_table, pridno)
WHERE day IS NOT NULL
