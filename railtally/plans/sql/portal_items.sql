WITH lists AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.list[*]') AS items FROM event_responses
), elements AS (
    SELECT response_id, line_id, period, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM lists
)
SELECT response_id, line_id, period, fetched_at, row_number() OVER (PARTITION BY response_id ORDER BY place) AS item_no,
       coalesce(item ->> 'colTitle', '') AS title, coalesce(item ->> 'colSday', '') AS first_text,
       coalesce(item ->> 'colEday', '') AS last_text, coalesce(item ->> 'idx', '') AS notice,
       if(list_contains(json_keys(item), 'colCate'), coalesce(item ->> 'colCate', ''), '기타') AS kind
FROM elements
WHERE json_type(item) = 'OBJECT'
