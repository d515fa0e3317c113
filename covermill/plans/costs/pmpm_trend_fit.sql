SELECT population_id, source_description, count(*) AS month_count, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, intercept + 22 * slope AS next_month_pmpm
FROM (
    SELECT *, date_diff('month', DATE '1999-02-01', month) AS x, paid::DOUBLE / member_months AS y
    FROM (${monthly_costs})
)
WHERE x BETWEEN 0 AND 21
GROUP BY population_id, source_description
HAVING month_count >= 3
