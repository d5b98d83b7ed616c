WITH good AS (
    SELECT * FROM landed_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
items AS (
    SELECT g.*, e FROM good g, unnest(CAST(json_extract(CAST(g.body AS JSON), '$.players') AS JSON[])) AS u(e)
    WHERE g.feed = 'squad' AND json_type(json_extract(CAST(g.body AS JSON), '$.players')) = 'ARRAY'
), objects AS (SELECT * FROM items WHERE json_type(e) = 'OBJECT')
SELECT team_id, season_id, json_extract_string(CAST(body AS JSON), '$.team.name') AS team_name, CASE WHEN regexp_matches(json_extract_string(e, '$.id'), '^-?[0-9]+\.0*$') THEN regexp_extract(json_extract_string(e, '$.id'), '^(-?[0-9]+)', 1) ELSE json_extract_string(e, '$.id') END AS player_id,
    json_extract_string(e, '$.name.display') AS display_name, json_extract_string(e, '$.name.first') AS first_name, json_extract_string(e, '$.name.last') AS last_name,
    json_extract_string(e, '$.position') AS position, TRY_CAST(json_extract_string(e, '$.shirtNum') AS DOUBLE) AS shirt_num, json_extract_string(e, '$.dates.birth') AS birth_date,
    json_extract_string(e, '$.dates.joinedClub') AS joined_club, json_extract_string(e, '$.country.country') AS nationality, TRY_CAST(json_extract_string(e, '$.height') AS DOUBLE) AS height_cm,
    TRY_CAST(json_extract_string(e, '$.weight') AS DOUBLE) AS weight_kg, json_extract_string(e, '$.preferredFoot') AS preferred_foot,
    CAST(CASE WHEN lower(trim(json_extract_string(e, '$.loan'))) IN ('true', '1', '1.0') THEN 1 WHEN lower(trim(json_extract_string(e, '$.loan'))) IN ('false', '0', '0.0') THEN 0 END AS INTEGER) AS is_loan,
    TIMESTAMP '2026-01-10 00:00:00' AS loaded_at
FROM objects
