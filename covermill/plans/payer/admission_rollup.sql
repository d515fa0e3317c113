-- The mean is rounded in whole hundredths, since decimal division would give a double.
SELECT population_id, source_description, month_date_id, member_enrolled_ind,
       sum(acute_count)::BIGINT AS acute_admit_count,
       sum(acute_days_total)::BIGINT AS acute_days,
       sign(sum(stay)) * ((abs(sum(stay)) + 5 * count(stay)) // (10 * count(stay))) / 10
           AS acute_avg_los,
       sum(ed_admit_to_ip_count)::BIGINT AS er_admit_count
FROM (SELECT *, (acute_days_avg * 100)::BIGINT AS stay FROM utilization)
WHERE kind = 'admission' AND population_id = 'POP1'
GROUP BY ALL
