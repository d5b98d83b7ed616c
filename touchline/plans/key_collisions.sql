SELECT 'stg_matches' AS model, surrogate_key, count(*) AS natural_keys, list_sort(list(tuple)) AS examples
FROM (SELECT DISTINCT md5(CAST(match_id AS VARCHAR) || CAST(season_id AS VARCHAR)) AS surrogate_key, CAST(match_id AS VARCHAR) || '|' || CAST(season_id AS VARCHAR) AS tuple FROM raw_matches WHERE match_id IS NOT NULL AND season_id IS NOT NULL)
GROUP BY surrogate_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_teams' AS model, surrogate_key, count(*) AS natural_keys, list_sort(list(tuple)) AS examples
FROM (SELECT DISTINCT md5(CAST(team_id AS VARCHAR) || CAST(season_id AS VARCHAR)) AS surrogate_key, CAST(team_id AS VARCHAR) || '|' || CAST(season_id AS VARCHAR) AS tuple FROM raw_teams WHERE team_id IS NOT NULL AND season_id IS NOT NULL)
GROUP BY surrogate_key HAVING count(*) > 1
UNION ALL
SELECT 'stg_team_squad' AS model, surrogate_key, count(*) AS natural_keys, list_sort(list(tuple)) AS examples
FROM (SELECT DISTINCT md5(CAST(player_id AS VARCHAR) || CAST(season_id AS VARCHAR) || CAST(team_id AS VARCHAR)) AS surrogate_key, CAST(player_id AS VARCHAR) || '|' || CAST(season_id AS VARCHAR) || '|' || CAST(team_id AS VARCHAR) AS tuple FROM raw_players WHERE player_id IS NOT NULL AND season_id IS NOT NULL AND team_id IS NOT NULL)
GROUP BY surrogate_key HAVING count(*) > 1
