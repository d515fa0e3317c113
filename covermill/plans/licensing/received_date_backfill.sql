WITH offers AS (SELECT license_id, st_received_date AS day FROM (${received_date_candidates}))
${filled_licenses}
