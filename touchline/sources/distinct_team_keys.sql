SELECT DISTINCT season_id, team_id FROM (WITH good AS (
    SELECT * FROM landed_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
items AS (
    SELECT g.*, e FROM good g, unnest(CAST(json_extract(CAST(g.body AS JSON), '$.data') AS JSON[])) AS u(e)
    WHERE g.feed = 'teams' AND json_type(json_extract(CAST(g.body AS JSON), '$.data')) = 'ARRAY'
), objects AS (SELECT * FROM items WHERE json_type(e) = 'OBJECT')
SELECT CASE WHEN regexp_matches(json_extract_string(e, '$.id'), '^-?[0-9]+\.0*$') THEN regexp_extract(json_extract_string(e, '$.id'), '^(-?[0-9]+)', 1) ELSE json_extract_string(e, '$.id') END AS team_id, season_id, json_extract_string(e, '$.name') AS team_name, json_extract_string(e, '$.shortName') AS short_name,
    json_extract_string(e, '$.abbr') AS abbreviation, json_extract_string(e, '$.stadium.name') AS stadium_name, json_extract_string(e, '$.stadium.city') AS city,
    TRY_CAST(json_extract_string(e, '$.stadium.capacity') AS DOUBLE) AS capacity, json_extract_string(e, '$.stadium.country') AS country FROM objects)
