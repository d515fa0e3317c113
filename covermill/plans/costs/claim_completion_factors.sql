WITH cells AS (
    SELECT *, (population_id, source_description) AS feed,
           date_diff('month', incurred_month, DATE '2000-11-01')::INT AS age_months
    FROM (${lag_cells})
), steps AS (
    SELECT feed, unnest(range(max(age_months))) AS k FROM cells GROUP BY feed
), factors AS (
    SELECT feed, k, coalesce(sum(paid) FILTER (lag_months <= k), 0) AS base,
           if(base > 0, sum(paid) FILTER (lag_months <= k + 1)::DOUBLE / base::DOUBLE, 1) AS factor
    FROM steps JOIN cells USING (feed)
    WHERE age_months > k
    GROUP BY feed, k
), months AS (
    SELECT feed, population_id, source_description, incurred_month, age_months,
           sum(paid)::DOUBLE AS paid_to_date
    FROM cells
    GROUP BY ALL
), developed AS (
    SELECT months.* EXCLUDE (feed), coalesce(product(factor), 1) AS development_factor
    FROM months
    LEFT JOIN factors ON factors.feed = months.feed AND k >= age_months
    GROUP BY ALL
)
SELECT *, paid_to_date * development_factor AS estimated_final_paid FROM developed
