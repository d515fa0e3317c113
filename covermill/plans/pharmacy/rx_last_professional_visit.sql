WITH nearest AS (
    SELECT * EXCLUDE (visit_uid, gap), min(gap) FILTER (gap >= 0) AS days_since_visit,
           first(visit_uid ORDER BY gap, visit_uid NULLS LAST) FILTER (gap >= 0) AS last_visit_uid,
           count(DISTINCT gap) FILTER (gap BETWEEN 0 AND 365) AS visit_days_in_year
    FROM (${rx_visit_pairs})
    GROUP BY ALL
)
SELECT source_description, population_id, rx_claim, empi_id, rx_incurred_from_date,
       rx_incurred_from_date - days_since_visit AS last_visit_date, last_visit_uid,
       days_since_visit, visit_days_in_year
FROM nearest
