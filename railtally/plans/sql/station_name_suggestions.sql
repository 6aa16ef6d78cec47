-- uses: station_name_resolution
WITH texts AS (
    SELECT name, lower(translate(nfc_normalize(name), $white_space, '')) AS text
    FROM (SELECT raw_name AS name FROM station_name_resolution UNION SELECT station_name FROM stations)
), comparable AS (
    SELECT name, if(length(text) > 2 AND ends_with(text, '역'), left(text, length(text) - 1), text) AS key FROM texts
), pairs AS (
    SELECT line_id, raw_name, record_count, r.station_name, listed, s.station_name AS suggested_name,
           (a.key <> b.key)::INT AS distance, s.line_order, station_id
    FROM station_name_resolution r
    JOIN stations s USING (line_id)
    JOIN comparable a ON a.name = r.raw_name
    JOIN comparable b ON b.name = s.station_name
    WHERE a.key <> '' AND list_bool_or(list_transform(range(length(a.key) + 1), lambda i:
        left(a.key, i) = left(b.key, i) AND (substr(a.key, i + 2) IN (substr(b.key, i + 1), substr(b.key, i + 2))
                                             OR substr(a.key, i + 1) = substr(b.key, i + 2))))
    QUALIFY row_number() OVER (PARTITION BY line_id, raw_name ORDER BY distance, s.line_order, station_id) = 1
)
SELECT * EXCLUDE (line_order, station_id) FROM pairs WHERE NOT listed OR (distance = 0 AND suggested_name <> station_name)
