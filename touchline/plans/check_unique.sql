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
current_teams AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, season_id ORDER BY loaded_at DESC NULLS FIRST, team_name ASC NULLS FIRST, short_name ASC NULLS FIRST, abbreviation ASC NULLS FIRST, stadium_name ASC NULLS FIRST, city ASC NULLS FIRST, capacity ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
        FROM raw_teams
    ) WHERE rn = 1
),
stg_teams AS (
    SELECT md5(team_id || CAST(season_id AS VARCHAR)) AS team_season_id, team_id, CAST(season_id AS VARCHAR) AS season_id,
        team_name, short_name, abbreviation, stadium_name, city, CAST(capacity AS INTEGER) AS capacity, country, loaded_at,
        TIMESTAMPTZ '2026-01-10 00:00:00+00' AS created_at
    FROM current_teams
),
current_squad AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY team_id, season_id ORDER BY loaded_at DESC NULLS FIRST) AS rk FROM raw_players
    ) WHERE rk = 1
),
squad AS (
    SELECT md5(player_id || CAST(season_id AS VARCHAR) || team_id) AS player_season_team_id,
        CAST(season_id AS VARCHAR) AS season_id, team_id, player_id, display_name, first_name, last_name, position,
        CAST(shirt_num AS INTEGER) AS shirt_num, CAST(birth_date AS DATE) AS birth_date, CAST(joined_club AS DATE) AS joined_club,
        nationality, CAST(height_cm AS DOUBLE) AS height_cm, CAST(weight_kg AS DOUBLE) AS weight_kg, preferred_foot,
        CAST(is_loan AS INTEGER) AS is_loan, loaded_at, TIMESTAMPTZ '2026-01-10 00:00:00+00' AS created_at
    FROM current_squad
)
SELECT 'stg_matches' AS model, match_id AS value, count(*) AS count FROM stg WHERE match_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_teams', team_season_id, count(*) FROM stg_teams WHERE team_season_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_team_squad', player_season_team_id, count(*) FROM squad WHERE player_season_team_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
