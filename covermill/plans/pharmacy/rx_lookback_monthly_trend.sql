SELECT population_id, source_description, date_trunc('month', incurred_from_date)::DATE AS month,
       count(*) AS rx_claims, count(*) FILTER (NOT supported) AS unsupported_claims,
       count(*) FILTER (NOT supported) / count(*) AS unsupported_share
FROM (${rx_support})
GROUP BY ALL
