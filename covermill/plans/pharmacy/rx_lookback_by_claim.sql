WITH buckets AS (
    SELECT source_description, population_id, count(*) AS rx_claims,
           count(*) FILTER (days_since_visit <= 365) AS within_year_count,
           count(*) FILTER (days_since_visit > 365) AS not_within_year_count,
           count(*) FILTER (days_since_visit IS NULL) AS no_p_claim_count
    FROM (${rx_last_professional_visit})
    GROUP BY ALL
)
SELECT *, (200 * within_year_count + rx_claims) // (2 * rx_claims) / 100 AS within_year_perc,
       (200 * not_within_year_count + rx_claims) // (2 * rx_claims) / 100 AS not_within_year_perc,
       (200 * no_p_claim_count + rx_claims) // (2 * rx_claims) / 100 AS no_p_claim_perc
FROM buckets
