SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY team_id, season_id ORDER BY loaded_at DESC NULLS FIRST) AS rk FROM raw_players
) WHERE rk = 1
