-- Members and exact paid amount of each feed's months that have members.
WITH members AS (
    SELECT population_id, claim_source_description AS source_description,
           date_trunc('month', month)::DATE AS month, count(DISTINCT empi_id) AS member_months
    FROM member_months
    GROUP BY ALL
), spent AS (
    SELECT population_id, source_description,
           date_trunc('month', incurred_from_date)::DATE AS month, sum(total_paid_charge) AS paid
    FROM claims
    WHERE claim_status IS DISTINCT FROM 'D'
    GROUP BY ALL
)
SELECT * REPLACE (coalesce(paid, 0) AS paid)
FROM (FROM members WHERE COLUMNS(*) IS NOT NULL AND member_months > 0)
LEFT JOIN spent USING (population_id, source_description, month)
