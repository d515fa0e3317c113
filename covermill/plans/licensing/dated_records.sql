-- Legacy records with the date that their text names, if it names one.
SELECT *, if(regexp_full_match(recddt, '[0-9]{8}') AND recddt >= '00010101',
             try_strptime(recddt, '%Y%m%d')::DATE, NULL) AS day
FROM legacy_records
