SELECT population_id, source_description, incurred_from_month_id, empi_id, form_type, claim_id,
       claim_status, total_paid_charge, total_billed_charge, adjudicated_payer_allowed_amount
FROM claims
ANTI JOIN (
    SELECT empi_id, effective_period_start_dt_id AS incurred_from_month_id
    FROM member_info
    WHERE cms_member_info_type = 'CMS_ACO_EXCLUSION_REASON'
) USING (empi_id, incurred_from_month_id)
WHERE population_id = 'POP1'
  AND form_type IN ('I', 'P', 'Rx')
  AND coalesce(claim_status, 'A') = 'A'
  AND incurred_from_month BETWEEN DATE '1999-02-01' AND DATE '2000-11-01'
  AND paid_date <= DATE '2000-11-30'
