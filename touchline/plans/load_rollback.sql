WITH rows_of_tables AS (
    SELECT 'raw_teams' AS table_name, season_id, team_id AS id, loaded_at FROM raw_teams
    UNION ALL SELECT 'raw_players', season_id, team_id, loaded_at FROM raw_players
    UNION ALL SELECT 'raw_matches', season_id, match_id, loaded_at FROM raw_matches
), judged AS (
    SELECT *, loaded_at IS NOT NULL AND loaded_at >= TIMESTAMP '2025-12-01' AND loaded_at < TIMESTAMP '2026-01-01' AS bad,
        first_value(loaded_at) OVER (PARTITION BY table_name, season_id, id ORDER BY loaded_at DESC NULLS FIRST) AS newest
    FROM rows_of_tables
)
SELECT table_name, season_id, id, newest AS removed_loaded_at, count(*) FILTER (bad) AS removed_rows,
    max(loaded_at) FILTER (NOT bad) AS current_loaded_at
FROM judged
WHERE newest >= TIMESTAMP '2025-12-01' AND newest < TIMESTAMP '2026-01-01'
GROUP BY ALL
