SELECT response_id, first_response_id, feed, season_id, fetched_at FROM (
    SELECT *, row_number() OVER w AS rn, first_value(response_id) OVER w AS first_response_id
    FROM landed_responses
    WINDOW w AS (PARTITION BY feed, competition_id, season_id, team_id, matchweek, body ORDER BY fetched_at ASC NULLS FIRST, response_id ASC)
) WHERE rn > 1
