-- Expression: the date that month_date_id spells, else null.
if(length(month_date_id::VARCHAR) = 8, try_strptime(month_date_id::VARCHAR, '%Y%m%d')::DATE, NULL)
