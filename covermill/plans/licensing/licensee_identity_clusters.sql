WITH RECURSIVE identifiers AS (
    SELECT agent_id,
           unnest(['npn ' || npn, 'entity ' || global_entity_id, 'scn ' || scn]) AS identifier
    FROM agents
    LEFT JOIN identity_aliases USING (global_entity_id)
), links AS (
    SELECT DISTINCT one.agent_id AS reached, other.agent_id AS neighbor
    FROM identifiers AS one JOIN identifiers AS other USING (identifier)
), closure (agent_id, reached) AS (
    SELECT agent_id, agent_id FROM agents
    UNION
    SELECT agent_id, neighbor FROM closure JOIN links USING (reached)
)
SELECT agent_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM closure GROUP BY ALL
