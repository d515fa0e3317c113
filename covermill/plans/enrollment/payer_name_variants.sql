SELECT payer_name AS payer, first(payer_name) OVER (
           PARTITION BY upper(trim(regexp_replace(payer_name, '[[:space:]]+', ' ', 'g'), ' '))
           ORDER BY count(*) DESC, payer_name
       ) AS usual_spelling,
       count(*) AS roster_rows, count(DISTINCT empi_id) AS members
FROM member_months
GROUP BY payer_name
QUALIFY payer != usual_spelling
