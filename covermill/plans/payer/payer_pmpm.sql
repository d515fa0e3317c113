WITH members AS (
    SELECT population_id, source_description, payer, ${month_of_id} AS month,
           count(DISTINCT empi_id) FILTER (medical) AS med,
           count(DISTINCT empi_id) FILTER (pharmacy) AS rx
    FROM (${payer_roster})
    GROUP BY ALL
), enrolled AS (
    SELECT *, ${month_of_id} AS month FROM (${claim_metrics}) WHERE member_enrolled_ind = 1
), priced AS (
    -- Each amount is divided in whole cents, so that halves round exactly.
    SELECT *, [
        sign(rate[1]) * ((abs(rate[1])::VARCHAR::DECIMAL(28, 2) * 200 + rate[2])::HUGEINT
            // nullif(2 * rate[2], 0)) / 100
        FOR rate IN [(hdr_ttl_paid_med, med), (hdr_ttl_allowed_med, med), (hdr_ttl_billed_med, med),
                     (hdr_ttl_paid_rx, rx), (hdr_ttl_allowed_rx, rx), (hdr_ttl_billed_rx, rx)]
    ] AS pmpm
    FROM members
    LEFT JOIN enrolled USING (population_id, source_description, month)
)
SELECT TIMESTAMPTZ '2001-01-01 00:00:00+00' AS snapshot_dt_tm, 'demo' AS client_schema,
       'spark' AS platform, source_description, payer, NULL::VARCHAR AS plan, month,
       med AS medical_member_months,
       hdr_ttl_paid_med AS medical_total_paid_amount,
       hdr_ttl_allowed_med AS medical_total_allowed_amount,
       hdr_ttl_billed_med AS medical_total_billed_amount,
       pmpm[1] AS medical_paid_pmpm, pmpm[2] AS medical_allowed_pmpm,
       pmpm[3] AS medical_billed_pmpm,
       total_med_claim_count AS medical_claim_count,
       total_med_claim_line_count AS medical_claim_line_count,
       rx AS pharmacy_member_months,
       hdr_ttl_paid_rx AS pharmacy_total_paid_amount,
       hdr_ttl_allowed_rx AS pharmacy_total_allowed_amount,
       hdr_ttl_billed_rx AS pharmacy_total_billed_amount,
       pmpm[4] AS pharmacy_paid_pmpm, pmpm[5] AS pharmacy_allowed_pmpm,
       pmpm[6] AS pharmacy_billed_pmpm,
       total_rx_claim_count AS pharmacy_claim_count,
       total_rx_claim_line_count AS pharmacy_claim_line_count,
       -- The columns that start at zero.
       0::BIGINT AS claim_count_for_persons_with_no_coverage,
       0::BIGINT AS claim_line_count_for_persons_with_no_coverage,
       0::BIGINT AS accountable_provider_visit_count,
       0::DOUBLE AS accountable_provider_visits_per_1000_mbr_yrs,
       0::BIGINT AS acute_admit_count, 0::BIGINT AS acute_days, 0::DOUBLE AS acute_avg_los,
       0::DOUBLE AS acute_admits_per_1000_mbr_yrs, 0::DOUBLE AS acute_days_per_1000_mbr_yrs,
       0::BIGINT AS er_admit_count, 0::DOUBLE AS er_admits_per_1000_mbr_yrs,
       0::BIGINT AS non_specialist_visit_count,
       0::DOUBLE AS non_specialist_visits_per_1000_mbr_yrs,
       0::BIGINT AS specialist_visit_count, 0::DOUBLE AS specialist_visits_per_1000_mbr_yrs,
       NULL::VARCHAR AS benefit_type, population_id,
       svc_ttl_paid_med AS medical_service_paid_amount,
       svc_ttl_allowed_med AS medical_service_allowed_amount,
       svc_ttl_billed_med AS medical_service_billed_amount,
       svc_ttl_paid_rx AS pharmacy_service_paid_amount,
       svc_ttl_allowed_rx AS pharmacy_service_allowed_amount,
       svc_ttl_billed_rx AS pharmacy_service_billed_amount
FROM priced
