${member_month_counts}
