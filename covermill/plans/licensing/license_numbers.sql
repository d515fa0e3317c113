-- The state's open licenses without a received date, once for each alias of their agent.
SELECT license_id, npn, scn, coalesce(scn, oin) AS lookup_number, license_class_desc
FROM licenses
JOIN license_classes USING (license_class_id)
JOIN agents USING (agent_id)
JOIN identity_aliases USING (global_entity_id)
WHERE licenses.jurisdiction_id = (${state_id})
  AND received_date IS NULL AND license_status_code IN ('Y', 'N')
