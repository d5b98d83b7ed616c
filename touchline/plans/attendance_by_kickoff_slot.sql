WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, season_id ORDER BY loaded_at DESC NULLS FIRST, matchweek ASC NULLS FIRST, kickoff ASC NULLS FIRST, status ASC NULLS FIRST, result_type ASC NULLS FIRST, ground ASC NULLS FIRST, home_team ASC NULLS FIRST, home_team_id ASC NULLS FIRST, home_abbr ASC NULLS FIRST, home_score_ht ASC NULLS FIRST, home_score ASC NULLS FIRST, home_redcard ASC NULLS FIRST, away_team ASC NULLS FIRST, away_team_id ASC NULLS FIRST, away_abbr ASC NULLS FIRST, away_score_ht ASC NULLS FIRST, away_score ASC NULLS FIRST, away_redcard ASC NULLS FIRST, attendance ASC NULLS FIRST) AS rn
        FROM raw_matches
    ) WHERE rn = 1
),
stg AS (
    SELECT md5(match_id || CAST(season_id AS VARCHAR)) AS match_season_id, match_id,
        CAST(season_id AS VARCHAR) AS season_id, CAST(matchweek AS INTEGER) AS matchweek,
        CAST(kickoff AS TIMESTAMP) AS kickoff_at, status, result_type, ground, home_team, home_team_id,
        CAST(home_score_ht AS INTEGER) AS home_score_halftime, CAST(home_score AS INTEGER) AS home_score_final,
        CAST(home_redcard AS INTEGER) AS home_redcards, away_team, away_team_id,
        CAST(away_score_ht AS INTEGER) AS away_score_halftime, CAST(away_score AS INTEGER) AS away_score_final,
        CAST(away_redcard AS INTEGER) AS away_redcards, CAST(attendance AS INTEGER) AS attendance, loaded_at,
        TIMESTAMPTZ '2026-01-10 00:00:00+00' AS created_at
    FROM current_rows
),
slots AS (
    SELECT season_id, CAST(dayofweek(kickoff_at) + 1 AS INTEGER) AS weekday, CAST(hour(kickoff_at) AS INTEGER) AS kickoff_hour,
        count(DISTINCT match_id) AS matches, avg(attendance) AS avg_attendance, sum(attendance) AS total
    FROM stg WHERE status = 'FullTime' AND attendance IS NOT NULL AND kickoff_at IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT season_id, weekday, kickoff_hour, matches, avg_attendance, total / sum(total) OVER (PARTITION BY season_id) AS attendance_share
FROM slots
