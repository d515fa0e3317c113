SELECT population_id, claim_id, empi_id, source_description, lines AS service_line_count,
       line_paid::DOUBLE AS service_paid_amount, line_billed::DOUBLE AS service_billed_amount,
       line_allowed::DOUBLE AS service_allowed_amount
FROM (${line_totals})
WHERE population_id = 'POP1' AND source_description IN ('SRC0', 'SRC1')
