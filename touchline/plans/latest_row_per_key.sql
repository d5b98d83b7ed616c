WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, season_id ORDER BY loaded_at DESC NULLS FIRST, matchweek ASC NULLS FIRST, kickoff ASC NULLS FIRST, status ASC NULLS FIRST, result_type ASC NULLS FIRST, ground ASC NULLS FIRST, home_team ASC NULLS FIRST, home_team_id ASC NULLS FIRST, home_abbr ASC NULLS FIRST, home_score_ht ASC NULLS FIRST, home_score ASC NULLS FIRST, home_redcard ASC NULLS FIRST, away_team ASC NULLS FIRST, away_team_id ASC NULLS FIRST, away_abbr ASC NULLS FIRST, away_score_ht ASC NULLS FIRST, away_score ASC NULLS FIRST, away_redcard ASC NULLS FIRST, attendance ASC NULLS FIRST) AS rn
        FROM raw_matches
    ) WHERE rn = 1
)
SELECT * FROM current_rows
