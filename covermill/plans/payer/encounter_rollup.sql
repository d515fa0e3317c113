SELECT population_id, source_description, month_date_id, member_enrolled_ind,
       sum(COLUMNS('_visit_count'))::BIGINT
FROM utilization
WHERE kind = 'encounter' AND population_id = 'POP1'
GROUP BY ALL
