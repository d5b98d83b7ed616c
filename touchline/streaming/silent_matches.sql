WITH updates AS (
    SELECT match_id, season_id, loaded_at, status FROM raw_matches WHERE loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, season_id, loaded_at
        ORDER BY matchweek NULLS FIRST, kickoff NULLS FIRST, status NULLS FIRST) = 1
), followed AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY match_id, season_id ORDER BY loaded_at) AS resumed_at,
        (SELECT max(loaded_at) FROM raw_matches) AS newest
    FROM updates
)
SELECT match_id, season_id, loaded_at AS silent_since, status, resumed_at
FROM followed
WHERE status IN ('FirstHalf', 'HalfTime', 'SecondHalf')
    AND newest > loaded_at + INTERVAL 30 MINUTE
    AND (resumed_at IS NULL OR resumed_at > loaded_at + INTERVAL 30 MINUTE)
