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
)
SELECT * FROM squad WHERE player_season_team_id IS NULL
