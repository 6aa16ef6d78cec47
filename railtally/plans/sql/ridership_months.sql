SELECT DISTINCT line_id, strftime(service_date, '%Y-%m') AS period FROM hourly_counts
