SELECT population_id, source_description, timezone('UTC', claims.loaded_at)::DATE AS load_date,
       count(*) AS pair_count, coalesce(sum(paid_amount), 0)::DOUBLE AS line_paid
FROM claims
JOIN claim_lines USING (population_id, source_description, empi_id, claim_id)
WHERE claim_status IS DISTINCT FROM 'D' AND service_status IS DISTINCT FROM 'D'
  AND abs(epoch_us(claims.loaded_at) - epoch_us(claim_lines.loaded_at)) <= 24 * 3600e6
GROUP BY ALL
