SELECT cluster_id, jurisdiction_id, license_class_id, count(*) AS license_count,
       count(DISTINCT agent_id) AS agent_count, min(license_id) AS first_license_id,
       max(license_id) AS last_license_id
FROM licenses
JOIN (${licensee_identity_clusters}) USING (agent_id)
WHERE license_status_code IN ('Y', 'N')
  AND jurisdiction_id IS NOT NULL AND license_class_id IS NOT NULL
GROUP BY ALL
HAVING agent_count > 1
