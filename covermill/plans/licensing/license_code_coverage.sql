SELECT legacy_code, license_class,
       CASE WHEN license_class IS NULL THEN 'unmapped'
            WHEN license_class IN (
                SELECT license_class FROM license_classes WHERE jurisdiction_id = (${state_id})
            ) THEN 'present'
            ELSE 'missing' END AS coverage,
       count(*) AS code_rows, count(*) - count(end_dte) AS open_rows, min(beg_dte) AS first_begin
FROM (${license_types})
GROUP BY legacy_code, license_class
