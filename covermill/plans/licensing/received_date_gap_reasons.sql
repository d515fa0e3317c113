WITH numbers AS (
    SELECT license_id, license_status_code, license_class_desc, agents.agent_id AS agent,
           if(alias.global_entity_id IS NOT NULL, coalesce(scn, oin), NULL) AS number
    FROM licenses
    LEFT JOIN license_classes USING (license_class_id)
    LEFT JOIN agents ON agents.agent_id = licenses.agent_id
    LEFT JOIN identity_aliases AS alias ON alias.global_entity_id = agents.global_entity_id
    WHERE licenses.jurisdiction_id = (${state_id}) AND received_date IS NULL
), tested AS (
    SELECT *, number IN (SELECT pridno FROM legacy_records WHERE legacy_table = 'pa002') AS adjusts,
           number IN (
               SELECT pridno FROM legacy_records WHERE legacy_table = 'ag002'
           ) IS NOT TRUE AS is_free,
           number IN (
               SELECT pridno FROM legacy_records
               WHERE legacy_table = 'pa002' AND recddt NOT IN ('', '00000000')
           ) AS is_dated
    FROM numbers
), outcomes AS (
    SELECT license_class_desc,
           CASE WHEN license_status_code IN ('Y', 'N') IS NOT TRUE THEN 'other_status'
                WHEN license_class_desc IS DISTINCT FROM 'Adjust' THEN 'other_class'
                WHEN agent IS NULL THEN 'no_agent'
                WHEN count(number) = 0 THEN 'no_number'
                WHEN count(*) FILTER (adjusts) = 0 THEN 'no_adjuster_record'
                WHEN count(*) FILTER (adjusts AND is_free) = 0 THEN 'has_agent_record'
                WHEN count(*) FILTER (is_dated AND is_free) = 0 THEN 'no_date'
                ELSE 'has_candidate' END AS outcome
    FROM tested
    GROUP BY license_id, license_status_code, license_class_desc, agent
)
SELECT *, count(*) AS license_count FROM outcomes GROUP BY ALL
