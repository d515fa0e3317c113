SELECT 'classes' AS subject, license_class AS detail, 1 AS amount
FROM license_classes
WHERE jurisdiction_id = (${state_id})
UNION ALL
SELECT 'dated_licenses', process_type, 1 FROM licenses WHERE received_date IS NOT NULL
UNION ALL
SELECT 'gaps', outcome, license_count FROM (${received_date_gap_reasons})
