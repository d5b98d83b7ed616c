WITH good AS (
    SELECT * FROM landed_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
),
items AS (
    SELECT g.*, e FROM good g, unnest(CAST(json_extract(CAST(g.body AS JSON), '$.data') AS JSON[])) AS u(e)
    WHERE g.feed = 'matches' AND json_type(json_extract(CAST(g.body AS JSON), '$.data')) = 'ARRAY'
), objects AS (SELECT * FROM items WHERE json_type(e) = 'OBJECT')
SELECT CASE WHEN regexp_matches(json_extract_string(e, '$.matchId'), '^-?[0-9]+\.0*$') THEN regexp_extract(json_extract_string(e, '$.matchId'), '^(-?[0-9]+)', 1) ELSE json_extract_string(e, '$.matchId') END AS match_id, season_id,
    CASE WHEN TRY_CAST(json_extract_string(e, '$.matchWeek') AS DOUBLE) = floor(TRY_CAST(json_extract_string(e, '$.matchWeek') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(e, '$.matchWeek') AS DOUBLE) AS BIGINT) END AS matchweek,
    json_extract_string(e, '$.kickoff') AS kickoff, json_extract_string(e, '$.period') AS status, json_extract_string(e, '$.resultType') AS result_type, json_extract_string(e, '$.ground') AS ground,
    json_extract_string(e, '$.homeTeam.name') AS home_team, CASE WHEN regexp_matches(json_extract_string(e, '$.homeTeam.id'), '^-?[0-9]+\.0*$') THEN regexp_extract(json_extract_string(e, '$.homeTeam.id'), '^(-?[0-9]+)', 1) ELSE json_extract_string(e, '$.homeTeam.id') END AS home_team_id, json_extract_string(e, '$.homeTeam.abbr') AS home_abbr,
    TRY_CAST(json_extract_string(e, '$.homeTeam.halfTimeScore') AS DOUBLE) AS home_score_ht, CASE WHEN json_extract_string(e, '$.period') = 'FullTime' THEN TRY_CAST(json_extract_string(e, '$.homeTeam.score') AS DOUBLE) END AS home_score,
    TRY_CAST(json_extract_string(e, '$.homeTeam.redCards') AS DOUBLE) AS home_redcard,
    json_extract_string(e, '$.awayTeam.name') AS away_team, CASE WHEN regexp_matches(json_extract_string(e, '$.awayTeam.id'), '^-?[0-9]+\.0*$') THEN regexp_extract(json_extract_string(e, '$.awayTeam.id'), '^(-?[0-9]+)', 1) ELSE json_extract_string(e, '$.awayTeam.id') END AS away_team_id, json_extract_string(e, '$.awayTeam.abbr') AS away_abbr,
    TRY_CAST(json_extract_string(e, '$.awayTeam.halfTimeScore') AS DOUBLE) AS away_score_ht, CASE WHEN json_extract_string(e, '$.period') = 'FullTime' THEN TRY_CAST(json_extract_string(e, '$.awayTeam.score') AS DOUBLE) END AS away_score,
    TRY_CAST(json_extract_string(e, '$.awayTeam.redCards') AS DOUBLE) AS away_redcard,
    TRY_CAST(json_extract_string(e, '$.attendance') AS DOUBLE) AS attendance, TIMESTAMP '2026-01-10 00:00:00' AS loaded_at
FROM objects
