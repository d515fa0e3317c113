SELECT DISTINCT source_description, population_id, claim_uid, form_type, empi_id, incurred_from_date
FROM claims
JOIN (VALUES ('Rx', DATE '1999-01-01'), ('P', DATE '1998-01-01')) AS periods (form_type, first_day)
    USING (form_type)
WHERE population_id = 'POP1' AND incurred_from_date BETWEEN first_day AND DATE '2001-01-01'
