SELECT license_id, legacy_table, min(day) AS received_date FROM (${class_dates}) GROUP BY ALL
