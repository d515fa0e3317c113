WITH held AS (
    SELECT population_id, empi_id, date_trunc('month', month)::DATE AS month,
           min(payer_name) AS payer
    FROM member_months
    WHERE contains(lower(benefit_type), 'medical')
    GROUP BY ALL
)
SELECT population_id, after.month, before.payer AS from_payer, after.payer AS to_payer,
       count(*) AS members
FROM held AS before
JOIN held AS after USING (population_id, empi_id)
WHERE date_diff('month', before.month, after.month) = 1 AND before.payer != after.payer
GROUP BY ALL
