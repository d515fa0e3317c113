FROM (${recoded_classes})
ANTI JOIN (FROM license_classes WHERE jurisdiction_id = (${state_id})) USING (license_class)
