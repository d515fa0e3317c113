-- Legacy license types with their trimmed code, their class and their cleaned description.
WITH crosswalk (legacy_code, license_class) AS (
    -- Each legacy license type code, with the license class that it becomes.
    VALUES ('BANR', 'BB'), ('AJ', 'ADJ'), ('BA', 'BB'), ('AJDHS', 'ADJ'), ('RPRDCR', 'PRO'),
           ('NPRDCR', 'PRO'), ('RPAJ', 'PAD'), ('NPAJ', 'PAD'), ('TRPRDCR', 'TMP'), ('RSL', 'SLB'),
           ('NSL', 'SLB'), ('LSEB', 'LSB'), ('LSEP', 'LSP'), ('MGA', 'MGA')
), trimmed AS (
    SELECT nullif(trim(ddval_cd, ' '), '') AS legacy_code, trim(long_dscr, ' ') AS text,
           trim(regexp_extract(text, '(?s)[[:space:]].*'), ' ') AS tail, beg_dte, end_dte
    FROM legacy_codes
    WHERE cddmn_name = 'LIC_TYPE_CD'
)
SELECT legacy_code, license_class, beg_dte, end_dte,
       if(text = 'Ind Adjust - Designate', 'Adjust', nullif(replace(tail, ' Individual', ''), ''))
           AS license_class_desc
FROM trimmed
LEFT JOIN crosswalk USING (legacy_code)
