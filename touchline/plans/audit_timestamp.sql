WITH current_teams AS (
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
SELECT team_season_id, loaded_at, created_at FROM stg_teams
