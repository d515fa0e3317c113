SELECT event::BIGINT AS migration_log_id, (${state_id}) AS jurisdiction_id,
       'test_script' AS script_name,
       TIMESTAMPTZ '2001-01-01 00:00:00+00' + to_hours(hour) AS script_timestamp, activity,
       NULL::VARCHAR AS process_type, 0::BIGINT AS version_ol,
       if(activity = 'END', (SELECT count(*) FROM (${license_class_migration})),
          (SELECT count(*) FROM license_classes)) AS class_rows
FROM (VALUES (1, 0, 'START'), (2, 1, 'START'), (3, 1, 'END')) AS events (event, hour, activity)
