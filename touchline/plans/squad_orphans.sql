WITH current_squad AS (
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
)
SELECT s.season_id, s.team_id, count(*) AS players FROM squad s
WHERE NOT EXISTS (SELECT 1 FROM stg_teams t WHERE t.season_id = s.season_id AND t.team_id = s.team_id)
GROUP BY 1, 2
