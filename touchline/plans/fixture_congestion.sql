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
    SELECT match_id, CAST(season_id AS VARCHAR) AS season_id, home_team_id, away_team_id, CAST(left(replace(kickoff, 'T', ' '), 19) AS TIMESTAMP) AS kickoff_at
    FROM current_rows WHERE kickoff IS NOT NULL
), sides AS (
    SELECT match_id, season_id, 'home' AS side, home_team_id AS team_id, kickoff_at FROM kicked WHERE home_team_id IS NOT NULL
    UNION ALL
    SELECT match_id, season_id, 'away', away_team_id, kickoff_at FROM kicked WHERE away_team_id IS NOT NULL
)
SELECT s.match_id, s.season_id, s.side, s.team_id, s.kickoff_at,
    count(DISTINCT (e.match_id, e.season_id)) FILTER (WHERE e.kickoff_at > s.kickoff_at - INTERVAL 168 HOUR) AS matches_before,
    date_diff('microsecond', max(e.kickoff_at), s.kickoff_at) / 3600000000.0 AS rest_hours
FROM sides s LEFT JOIN sides e ON e.team_id = s.team_id AND e.kickoff_at < s.kickoff_at
GROUP BY s.match_id, s.season_id, s.side, s.team_id, s.kickoff_at
