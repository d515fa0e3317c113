SELECT link.*, agent.recddt AS agrecddt, agency.recddt AS ayrecddt, surplus.recddt AS elrecddt,
       adjuster.recddt AS parecddt, viatical.recddt AS vcrecddt,
       agent.legacy_table IS NOT NULL AS has_agent_record
FROM (${license_numbers}) AS link
LEFT JOIN legacy_records AS agent ON agent.legacy_table = 'ag002' AND agent.pridno = lookup_number
LEFT JOIN legacy_records AS agency
    ON agency.legacy_table = 'ay002' AND agency.pridno = lookup_number
LEFT JOIN legacy_records AS surplus
    ON surplus.legacy_table = 'el002' AND surplus.pridno = lookup_number
LEFT JOIN legacy_records AS adjuster
    ON adjuster.legacy_table = 'pa002' AND adjuster.pridno = lookup_number
LEFT JOIN legacy_records AS viatical
    ON viatical.legacy_table = 'vc002' AND viatical.pridno = lookup_number
