SELECT state_id FROM jurisdictions WHERE state_code = 'ST'
