WITH exposure AS (
    SELECT population_id, source_description, year(month)::INT AS service_year,
           sum(member_months) AS member_months
    FROM (${monthly_costs})
    GROUP BY ALL
), factors AS (
    SELECT population_id, source_description, form_type, service_year,
           count(*) / max(member_months) AS use,
           coalesce(sum(total_paid_charge), 0)::DOUBLE / count(*) AS price
    FROM (SELECT *, year(incurred_from_date)::INT AS service_year FROM (${counted_claims}))
    JOIN exposure USING (population_id, source_description, service_year)
    WHERE benefit_group IS NOT NULL
    GROUP BY ALL
)
SELECT population_id, source_description, form_type, now.service_year,
       was.use * was.price AS prior_pmpm,
       (now.use - was.use) * (now.price + was.price) / 2 AS utilization_effect,
       (now.price - was.price) * (now.use + was.use) / 2 AS price_effect,
       now.use * now.price AS pmpm
FROM factors AS now
JOIN factors AS was USING (population_id, source_description, form_type)
WHERE now.service_year = was.service_year + 1
