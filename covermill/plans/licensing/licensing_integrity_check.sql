WITH links (check_name, value, found) AS (
    SELECT 'license_agent', agent_id, agent_id IN (SELECT agent_id FROM agents) FROM licenses
    UNION ALL
    SELECT 'license_class', license_class_id,
           license_class_id IN (SELECT license_class_id FROM license_classes)
    FROM licenses
    UNION ALL
    SELECT 'license_jurisdiction', jurisdiction_id,
           jurisdiction_id IN (SELECT state_id FROM jurisdictions)
    FROM licenses
    UNION ALL
    SELECT 'agent_alias', global_entity_id,
           global_entity_id IN (SELECT global_entity_id FROM identity_aliases)
    FROM agents
    UNION ALL
    SELECT 'alias_agent', global_entity_id,
           global_entity_id IN (SELECT global_entity_id FROM agents)
    FROM identity_aliases
), checks AS (
    SELECT unnest([
        'license_agent', 'license_class', 'license_jurisdiction', 'agent_alias', 'alias_agent'
    ]) AS check_name
)
SELECT checks.check_name, count(links.check_name) AS row_count,
       row_count - count(value) AS null_rows,
       count(value) FILTER (found IS NOT TRUE) AS unmatched_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS unmatched_values
FROM checks
LEFT JOIN links ON links.check_name = checks.check_name
GROUP BY checks.check_name
