SELECT * EXCLUDE (paid), paid::DOUBLE AS paid_amount,
       (sum(paid) OVER (
           PARTITION BY population_id, source_description, incurred_month ORDER BY lag_months
       ))::DOUBLE AS cumulative_paid
FROM (${lag_cells})
