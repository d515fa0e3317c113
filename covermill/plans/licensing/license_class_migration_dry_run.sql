SELECT if(was.license_class_id IS NULL, 'insert', 'update') AS change_type, now.license_class,
       now.license_class_desc, now.isactive, now.effective_date, now.termination_date,
       was.license_class_desc AS old_desc
FROM (${license_class_migration}) AS now
LEFT JOIN license_classes AS was ON was.license_class_id = now.license_class_id
WHERE was.license_class_id IS NULL OR was.license_class_desc IS DISTINCT FROM now.license_class_desc
UNION ALL BY NAME
SELECT 'log' AS change_type, unnest(['START', 'END']) || ' >> 02/13/01 17:04:09.250' AS message
