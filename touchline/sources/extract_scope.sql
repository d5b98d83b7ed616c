SELECT * FROM landed_responses
WHERE feed = 'matches' AND competition_id = 8 AND season_id BETWEEN 2025 AND 2025 AND matchweek BETWEEN 1 AND 38
