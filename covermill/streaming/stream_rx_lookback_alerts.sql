SELECT * EXCLUDE (supported) FROM (${rx_support}) WHERE NOT supported
