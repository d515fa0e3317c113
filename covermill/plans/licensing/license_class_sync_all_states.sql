WITH added AS (
    SELECT (SELECT greatest(max(license_class_id), 0) FROM license_classes) + row_number() OVER (
               ORDER BY state_id, license_class, license_class_desc NULLS FIRST, isactive
           ) AS license_class_id,
           state_id AS jurisdiction_id, license_class, license_class_desc, isactive,
           eff_date AS effective_date, term_date AS termination_date, true AS is_new
    FROM (
        SELECT *, unnest((SELECT list(state_id) FROM jurisdictions)) AS state_id
        FROM (${recoded_classes})
    ) AS offered
    WHERE license_class IS NOT NULL AND NOT EXISTS (
        FROM license_classes AS held
        WHERE held.jurisdiction_id = offered.state_id AND held.license_class = offered.license_class
    )
)
SELECT license_class_id, jurisdiction_id, license_class,
       if(license_class = 'TMP' AND jurisdiction_id IN (SELECT state_id FROM jurisdictions),
          'Temp Prod', license_class_desc) AS license_class_desc,
       isactive, effective_date, termination_date, coalesce(is_new, false) AS is_new
FROM (FROM license_classes UNION ALL BY NAME FROM added)
