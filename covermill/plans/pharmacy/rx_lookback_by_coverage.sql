WITH fills AS (
    SELECT *, (
        SELECT list(DISTINCT date_diff('month', month, rx_incurred_from_date))
        FROM member_months AS listed
        WHERE listed.population_id = fill.population_id
          AND listed.claim_source_description = fill.source_description
          AND listed.empi_id = fill.empi_id
    ) AS months_back
    FROM (${rx_last_professional_visit}) AS fill
)
SELECT population_id, source_description,
       CASE WHEN list_has_all(months_back, range(13)) THEN 'full_year'
            WHEN list_contains(months_back, 0) THEN 'part_year'
            ELSE 'not_enrolled' END AS coverage,
       count(*) AS rx_claims, count(*) FILTER (visit_days_in_year = 0) AS unsupported_claims,
       unsupported_claims / rx_claims AS unsupported_share
FROM fills
GROUP BY population_id, source_description, coverage
