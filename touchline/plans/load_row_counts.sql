SELECT 'raw_teams' AS table_name, loaded_at, count(*) AS rows FROM raw_teams GROUP BY loaded_at
UNION ALL
SELECT 'raw_players' AS table_name, loaded_at, count(*) AS rows FROM raw_players GROUP BY loaded_at
UNION ALL
SELECT 'raw_matches' AS table_name, loaded_at, count(*) AS rows FROM raw_matches GROUP BY loaded_at
