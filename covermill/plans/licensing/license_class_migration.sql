WITH added AS (
    SELECT (SELECT greatest(max(license_class_id), 0) FROM license_classes) + row_number() OVER (
               ORDER BY license_class NULLS FIRST, license_class_desc NULLS FIRST, isactive
           ) AS license_class_id,
           (${state_id}) AS jurisdiction_id, license_class, license_class_desc, isactive,
           eff_date AS effective_date, term_date AS termination_date,
           'tester' AS user_created, user_created AS user_last_modified,
           TIMESTAMPTZ '2001-01-01 00:00:00+00' AS date_created, date_created AS date_last_modified,
           'TEST_RUN' AS process_type,
           -- The settings that a new class starts with.
           'A' AS entity_type_ind, 'N' AS isdrlprequired, 'N' AS appt_allowed, 'LI' AS appt_level,
           'N' AS branch_office_ind, 'N' AS dhs_ind, 'N' AS iscerequired, 'N' AS targets_by_loa,
           'Y' AS report_gen_flag, 0 AS version_ol, 'N' AS allow_filings
    FROM (${license_class_candidates})
)
SELECT * REPLACE (
    if(license_class = 'TMP' AND jurisdiction_id = (${state_id}), 'Temp Prod', license_class_desc)
        AS license_class_desc
)
FROM (FROM license_classes UNION ALL BY NAME FROM added)
