WITH spellings AS (
    SELECT *, translate(trim(pridno, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cleaned_number
    FROM (
        SELECT legacy_table, pridno FROM legacy_records
        UNION ALL SELECT NULL, scn FROM identity_aliases
        UNION ALL SELECT NULL, oin FROM agents
    )
    WHERE pridno IS NOT NULL
), known AS (FROM spellings WHERE legacy_table IS NULL)
SELECT legacy_table, pridno, count(*) AS record_count, cleaned_number,
       (SELECT min(pridno) FROM known WHERE known.cleaned_number = spellings.cleaned_number)
           AS suggested_number
FROM spellings
WHERE pridno NOT IN (SELECT pridno FROM known)
GROUP BY legacy_table, pridno, cleaned_number
