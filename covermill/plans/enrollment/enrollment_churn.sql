WITH present AS (
    SELECT DISTINCT population_id, payer_name AS payer, empi_id,
           date_trunc('month', month)::DATE AS month
    FROM member_months
    WHERE population_id IS NOT NULL AND payer_name IS NOT NULL
      AND empi_id IS NOT NULL AND month IS NOT NULL
), carried AS (
    SELECT population_id, payer, empi_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_in
    FROM present
)
SELECT population_id, payer, month,
       count(is_in) AS members,
       count(*) FILTER (is_in AND was_in) AS stayed,
       count(*) FILTER (was_in IS NULL) AS joined,
       count(*) FILTER (is_in IS NULL) AS departed
FROM (SELECT *, true AS is_in FROM present)
FULL JOIN carried USING (population_id, payer, empi_id, month)
WHERE month <= (SELECT max(month) FROM present)
GROUP BY ALL
