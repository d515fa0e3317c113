WITH migrated AS (
    -- No license refers to a new class, so its id plays no part.
    SELECT * REPLACE (
        if(license_class_id IN (SELECT license_class_id FROM license_classes), license_class_id, NULL)
            AS license_class_id
    )
    FROM (${license_class_migration})
), filled AS (
    WITH license_classes AS (FROM migrated) FROM (${received_date_backfill})
), counts AS (
    SELECT *, false AS is_after FROM (${control_counts})
    UNION ALL
    SELECT *, true
    FROM (WITH license_classes AS (FROM migrated), licenses AS (FROM filled) FROM (${control_counts}))
    UNION ALL
    SELECT 'log', unnest(['START', 'END']), 1, true
)
SELECT subject, detail, sum(if(is_after, 0, amount))::BIGINT AS count_before,
       sum(if(is_after, amount, 0))::BIGINT AS count_after
FROM counts
GROUP BY ALL
