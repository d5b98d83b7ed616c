WITH current_rows AS (
    SELECT * FROM raw_matches
    QUALIFY row_number() OVER (
        PARTITION BY match_id, season_id
        ORDER BY loaded_at DESC NULLS FIRST, matchweek NULLS FIRST, kickoff NULLS FIRST, status NULLS FIRST, result_type NULLS FIRST,
            ground NULLS FIRST, home_team NULLS FIRST, home_team_id NULLS FIRST, home_abbr NULLS FIRST, home_score_ht NULLS FIRST,
            home_score NULLS FIRST, home_redcard NULLS FIRST, away_team NULLS FIRST, away_team_id NULLS FIRST, away_abbr NULLS FIRST,
            away_score_ht NULLS FIRST, away_score NULLS FIRST, away_redcard NULLS FIRST, attendance NULLS FIRST
    ) = 1
), kicked AS (
    SELECT match_id, season_id, home_team_id, away_team_id, CAST(left(replace(kickoff, 'T', ' '), 19) AS TIMESTAMP) AS kickoff_at FROM current_rows
), sides AS (
    SELECT match_id, season_id, 'home' AS side, home_team_id AS team_id, kickoff_at FROM kicked
    UNION ALL
    SELECT match_id, season_id, 'away', away_team_id, kickoff_at FROM kicked
), loads AS (
    SELECT s.*, (SELECT max(p.loaded_at) FROM raw_players p WHERE p.team_id = s.team_id AND p.season_id = s.season_id AND p.loaded_at < s.kickoff_at) AS squad_loaded_at
    FROM sides s
), squads AS (
    SELECT team_id, season_id, loaded_at, list_sort(list(DISTINCT player_id) FILTER (WHERE player_id IS NOT NULL)) AS player_ids FROM raw_players GROUP BY ALL
)
SELECT l.match_id, CAST(l.season_id AS VARCHAR) AS season_id, l.side, l.team_id, l.kickoff_at, l.squad_loaded_at, coalesce(q.player_ids, []) AS player_ids
FROM loads l LEFT JOIN squads q ON q.team_id = l.team_id AND q.season_id = l.season_id AND q.loaded_at = l.squad_loaded_at
