-- The claim metrics of the relation "taken": matched claims, each as often as it counts.
-- Line totals come from the relation "totals".
WITH carried AS (
    SELECT *, benefit_group = 'med' AS med, benefit_group = 'rx' AS rx, total_paid_charge AS paid,
           total_billed_charge AS billed, adjudicated_payer_allowed_amount AS allowed
    FROM taken
    LEFT JOIN totals USING (population_id, source_description, empi_id, claim_id)
)
SELECT TIMESTAMPTZ '2001-01-01 00:00:00+00' AS snapshot_dt_tm, 'demo' AS client_schema,
       population_id, source_description, month_date_id,
       (matching_rows > 0)::INT AS member_enrolled_ind,
       count(DISTINCT claim_id) FILTER (med) AS total_med_claim_count,
       sum(if(med, lines, 0))::BIGINT AS total_med_claim_line_count,
       count(DISTINCT claim_id) FILTER (rx) AS total_rx_claim_count,
       sum(if(rx, lines, 0))::BIGINT AS total_rx_claim_line_count,
       sum(paid)::DOUBLE AS hdr_ttl_paid,
       sum(billed)::DOUBLE AS hdr_ttl_billed,
       sum(allowed)::DOUBLE AS hdr_ttl_allowed,
       sum(paid) FILTER (med)::DOUBLE AS hdr_ttl_paid_med,
       sum(paid) FILTER (rx)::DOUBLE AS hdr_ttl_paid_rx,
       sum(billed) FILTER (med)::DOUBLE AS hdr_ttl_billed_med,
       sum(billed) FILTER (rx)::DOUBLE AS hdr_ttl_billed_rx,
       sum(allowed) FILTER (med)::DOUBLE AS hdr_ttl_allowed_med,
       sum(allowed) FILTER (rx)::DOUBLE AS hdr_ttl_allowed_rx,
       sum(lines)::BIGINT AS service_line_count,
       sum(line_paid)::DOUBLE AS service_paid_amount,
       sum(line_billed)::DOUBLE AS service_billed_amount,
       sum(line_allowed)::DOUBLE AS service_allowed_amount,
       sum(line_paid) FILTER (med)::DOUBLE AS svc_ttl_paid_med,
       sum(line_paid) FILTER (rx)::DOUBLE AS svc_ttl_paid_rx,
       sum(line_billed) FILTER (med)::DOUBLE AS svc_ttl_billed_med,
       sum(line_billed) FILTER (rx)::DOUBLE AS svc_ttl_billed_rx,
       sum(line_allowed) FILTER (med)::DOUBLE AS svc_ttl_allowed_med,
       sum(line_allowed) FILTER (rx)::DOUBLE AS svc_ttl_allowed_rx
FROM carried
GROUP BY population_id, source_description, month_date_id, member_enrolled_ind
