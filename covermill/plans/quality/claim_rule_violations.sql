WITH tested AS (
    SELECT source_description,
           paid_date < incurred_from_date AS paid_before_service,
           timezone('UTC', loaded_at)::DATE < incurred_from_date AS loaded_before_service,
           abs(total_paid_charge) > abs(total_billed_charge) AS paid_above_billed,
           abs(total_paid_charge) > abs(adjudicated_payer_allowed_amount) AS paid_above_allowed,
           total_paid_charge < 0 AND claim_status != 'R' AS negative_but_not_reversed,
           incurred_from_month != date_trunc('month', incurred_from_date)
               AS month_differs_from_date,
           incurred_from_month_id != strftime(incurred_from_date, '%Y%m01')::INT
               AS month_id_differs_from_date,
           form_type NOT IN ('I', 'P', 'Rx') AND regexp_full_match(form_type, ' *(?i:I|P|Rx) *')
               AS misspelled_form,
           claim_status != 'D' AND regexp_full_match(claim_status, ' *[Dd] *') AS misspelled_denial
    FROM claims
)
SELECT source_description, rule, count(broken) AS checked_rows,
       count(*) FILTER (broken) AS broken_rows, avg(broken::INT) AS broken_share
FROM tested UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (source_description))))
GROUP BY ALL
