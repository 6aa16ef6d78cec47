WITH slots AS (
    SELECT line_id, service_date, count(*) AS slot_rows, count(DISTINCT riders) AS slot_values,
           sum(riders) - sum(DISTINCT riders) AS copied
    FROM hourly_counts
    GROUP BY line_id, service_date, station_name, direction, hour_of_day
)
SELECT line_id, strftime(service_date, '%Y-%m') AS period, sum(slot_rows)::BIGINT AS row_count, count(*) AS slot_count,
       count(*) FILTER (slot_rows > 1) AS repeated_slots, count(*) FILTER (slot_values > 1) AS conflicting_slots,
       sum(slot_rows - slot_values)::BIGINT AS copy_rows, sum(copied)::BIGINT AS copy_riders
FROM slots
GROUP BY ALL
