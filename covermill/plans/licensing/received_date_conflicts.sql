SELECT license_id, license_class_desc, count(DISTINCT day) AS date_count,
       count(DISTINCT pridno) AS number_count, min(day) AS earliest_date, max(day) AS latest_date,
       (max(day) - min(day))::INT AS spread_days
FROM (${class_dates})
GROUP BY ALL
HAVING date_count > 1
