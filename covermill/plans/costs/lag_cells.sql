-- The cells of the lag triangle, with exact amounts.
SELECT population_id, source_description,
       date_trunc('month', incurred_from_date)::DATE AS incurred_month,
       date_diff('month', incurred_from_date, paid_date)::INT AS lag_months,
       count(*) AS claim_rows, coalesce(sum(total_paid_charge), 0) AS paid
FROM claims
WHERE claim_status IS DISTINCT FROM 'D'
  AND paid_date BETWEEN incurred_from_date AND DATE '2000-11-30'
GROUP BY ALL
