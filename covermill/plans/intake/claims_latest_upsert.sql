SELECT DISTINCT ON (claim_uid)
       claim_uid, loaded_at, total_paid_charge, claim_status, incurred_from_date
FROM claims
WHERE claim_uid IS NOT NULL
ORDER BY ALL DESC NULLS LAST
