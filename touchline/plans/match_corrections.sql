WITH per_load AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT match_id, season_id, loaded_at, status, home_score, away_score,
            row_number() OVER (PARTITION BY match_id, season_id, loaded_at ORDER BY matchweek ASC NULLS FIRST, kickoff ASC NULLS FIRST, status ASC NULLS FIRST, result_type ASC NULLS FIRST, ground ASC NULLS FIRST, home_team ASC NULLS FIRST, home_team_id ASC NULLS FIRST, home_abbr ASC NULLS FIRST, home_score_ht ASC NULLS FIRST, home_score ASC NULLS FIRST, home_redcard ASC NULLS FIRST, away_team ASC NULLS FIRST, away_team_id ASC NULLS FIRST, away_abbr ASC NULLS FIRST, away_score_ht ASC NULLS FIRST, away_score ASC NULLS FIRST, away_redcard ASC NULLS FIRST, attendance ASC NULLS FIRST) AS rn
        FROM raw_matches
    ) WHERE rn = 1
), seq AS (
    SELECT *, lag(loaded_at) OVER w AS previous_loaded_at, lag(status) OVER w AS previous_status,
        lag(home_score) OVER w AS previous_home_score, lag(away_score) OVER w AS previous_away_score,
        row_number() OVER w AS k
    FROM per_load WINDOW w AS (PARTITION BY match_id, season_id ORDER BY loaded_at ASC NULLS LAST)
)
SELECT match_id, season_id, previous_loaded_at, loaded_at, previous_status, status, previous_home_score, home_score,
    previous_away_score, away_score
FROM seq WHERE k > 1 AND (status IS DISTINCT FROM previous_status OR home_score IS DISTINCT FROM previous_home_score
    OR away_score IS DISTINCT FROM previous_away_score)
