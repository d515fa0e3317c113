SELECT source_description, population_id,
       (200 * count(*) FILTER (date_diff <= 365) + count(*)) // (2 * count(*)) / 100
           AS within_year_perc,
       (200 * count(*) FILTER (date_diff > 365) + count(*)) // (2 * count(*)) / 100
           AS not_within_year_perc,
       (200 * count(*) FILTER (date_diff IS NULL) + count(*)) // (2 * count(*)) / 100
           AS no_p_claim_perc,
       count(*) AS total_p_claims
FROM (${rx_lookback_gaps})
GROUP BY ALL
