WITH periods AS (
    SELECT license_class, beg_dte AS opens, coalesce(end_dte, DATE '9999-12-31') AS closes
    FROM (${license_types})
    WHERE license_class IS NOT NULL AND opens <= closes
), starts AS (
    -- A span starts where no earlier period reaches the day before.
    SELECT DISTINCT license_class, opens, (opens - 1 - (
        SELECT max(closes) FROM periods AS earlier
        WHERE earlier.license_class = periods.license_class AND earlier.opens < periods.opens
    ))::INT AS gap
    FROM periods
)
SELECT license_class, min(periods.opens) AS begin_date,
       nullif(max(closes), DATE '9999-12-31') AS end_date, count(*) AS legacy_periods,
       gap AS gap_days_before
FROM periods
ASOF JOIN (SELECT *, opens AS span FROM starts WHERE coalesce(gap, 1) > 0) AS spans
    USING (license_class, opens)
GROUP BY license_class, span, gap
