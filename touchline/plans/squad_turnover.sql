WITH m AS (SELECT DISTINCT team_id, season_id, loaded_at, player_id FROM raw_players WHERE loaded_at IS NOT NULL),
snaps AS (SELECT DISTINCT team_id, season_id, loaded_at FROM m),
links AS (
    SELECT * FROM (SELECT team_id, season_id, loaded_at, lag(loaded_at) OVER (PARTITION BY team_id, season_id ORDER BY loaded_at) AS previous_loaded_at FROM snaps)
    WHERE previous_loaded_at IS NOT NULL
),
p AS (SELECT * FROM m WHERE player_id IS NOT NULL),
later AS (SELECT l.*, p.player_id FROM links l JOIN p ON p.team_id = l.team_id AND p.season_id = l.season_id AND p.loaded_at = l.loaded_at),
earlier AS (SELECT l.*, p.player_id FROM links l JOIN p ON p.team_id = l.team_id AND p.season_id = l.season_id AND p.loaded_at = l.previous_loaded_at)
SELECT team_id, season_id, loaded_at, player_id, previous_loaded_at, 'joined' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT team_id, season_id, loaded_at, player_id, previous_loaded_at, 'left' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
