SELECT license_id, npn, scn, license_class_desc AS license_class, parecddt AS st_raw_date,
       try_strptime(parecddt, '%Y%m%d')::DATE AS st_received_date, NULL::DATE AS stbs_received_date
FROM (${license_legacy_lookup})
WHERE license_class_desc = 'Adjust' AND NOT has_agent_record AND parecddt NOT IN ('', '00000000')
