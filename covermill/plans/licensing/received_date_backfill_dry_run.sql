FROM (${received_date_backfill}) EXCEPT FROM licenses
