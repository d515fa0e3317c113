SELECT * EXCLUDE (visit_uid, gap), gap AS date_diff, count(visit_uid) AS p_claim_count,
       DATE '1998-01-01' AS begindaterange, DATE '2001-01-01' AS enddaterange
FROM (${rx_visit_pairs})
WHERE coalesce(gap, 0) >= 0
GROUP BY ALL
