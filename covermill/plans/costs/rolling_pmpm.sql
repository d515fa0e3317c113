WITH months AS (${monthly_costs})
SELECT population_id, source_description, this.month, this.member_months,
       this.paid::DOUBLE AS paid_amount, count(*) AS months_present,
       sum(past.member_months)::BIGINT AS member_months_12m, sum(past.paid)::DOUBLE AS paid_12m,
       sum(past.paid)::DOUBLE / sum(past.member_months) AS pmpm_12m
FROM months AS this
JOIN months AS past USING (population_id, source_description)
WHERE date_diff('month', past.month, this.month) BETWEEN 0 AND 11
GROUP BY ALL
