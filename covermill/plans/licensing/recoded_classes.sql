SELECT license_class, license_class_desc, NULL::INT AS expiration_month, NULL::VARCHAR AS odd_even,
       if(end_dte IS NULL, 'Y', 'N') AS isactive, min(beg_dte) AS eff_date,
       max(end_dte) AS term_date
FROM (${license_types})
GROUP BY ALL
