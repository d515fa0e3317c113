-- Claims that are not denied, with the benefit group and the benefit word that their form needs.
SELECT claims.*, incurred_from_month_id AS month_date_id, benefit_group, benefit_word
FROM claims
LEFT JOIN (
    VALUES ('I', 'med', 'medical'), ('P', 'med', 'medical'), ('Rx', 'rx', 'pharm')
) AS needs (form_type, benefit_group, benefit_word) USING (form_type)
WHERE claim_status IS DISTINCT FROM 'D'
