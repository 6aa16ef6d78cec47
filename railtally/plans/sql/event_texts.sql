SELECT *, trim(coalesce(event_title, ''), $white_space) AS title, trim(coalesce(place, ''), $white_space) AS venue,
       trim(coalesce(detail_url, ''), $white_space) AS link, trim(coalesce(start_date, ''), $white_space) AS start_text,
       trim(coalesce(end_date, ''), $white_space) AS given_end, if(given_end = '', start_text, given_end) AS end_text,
       regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS start_shaped,
       regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS end_shaped,
       if(start_shaped AND start_text >= '0001', try_cast(start_text AS DATE), NULL) AS start_day,
       if(end_shaped AND end_text >= '0001', try_cast(end_text AS DATE), NULL) AS end_day
FROM city_events
