-- Enrollment of the reporting months whose plan and member are not excluded.
SELECT *
FROM member_months
WHERE month BETWEEN DATE '1999-02-01' AND DATE '2000-11-01'
  AND plan_name != 'PLAN_X'
  AND cms_exclusion_ind != 1
