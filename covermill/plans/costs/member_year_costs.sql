-- Claim rows and exact paid amount per population, year and person.
SELECT population_id, year(incurred_from_date)::INT AS service_year, empi_id,
       count(*) AS claim_rows, coalesce(sum(total_paid_charge), 0) AS paid
FROM claims
WHERE claim_status IS DISTINCT FROM 'D'
  AND population_id IS NOT NULL AND empi_id IS NOT NULL AND incurred_from_date IS NOT NULL
GROUP BY ALL
