WITH claim AS (
    SELECT *, row_number() OVER () AS delivery
    FROM (${counted_claims})
    WHERE population_id = 'POP1' AND source_description IN ('SRC0', 'SRC1')
      AND month_date_id BETWEEN 19990201 AND 20001101
), paired AS (
    SELECT claim.*, roster.listed, contains(lower(benefit_type), benefit_word) AS fits,
           plan_name != 'PLAN_X' AS on_plan, cms_exclusion_ind != 1 AS admitted
    FROM claim
    LEFT JOIN (
        SELECT *, claim_source_description AS source_description, true AS listed FROM member_months
    ) AS roster USING (population_id, source_description, empi_id, month_date_id)
), explained AS (
    SELECT source_description, month_date_id, total_paid_charge,
           CASE WHEN empi_id IS NULL THEN 'no_person'
                WHEN benefit_group IS NULL THEN 'other_form'
                WHEN count(listed) = 0 THEN 'not_on_roster'
                WHEN count(*) FILTER (fits) = 0 THEN 'wrong_benefit'
                WHEN count(*) FILTER (fits AND on_plan) = 0 THEN 'excluded_plan'
                WHEN count(*) FILTER (fits AND on_plan AND admitted) = 0 THEN 'excluded_member'
                ELSE 'enrolled' END AS reason
    FROM paired
    GROUP BY delivery, source_description, month_date_id, total_paid_charge, empi_id, benefit_group
)
SELECT source_description, month_date_id, reason, count(*) AS claim_rows,
       coalesce(sum(total_paid_charge), 0)::DOUBLE AS paid_amount
FROM explained
GROUP BY ALL
