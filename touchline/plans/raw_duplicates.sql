SELECT 'raw_teams' AS table_name, coalesce(team_id, '') || '|' || coalesce(CAST(season_id AS VARCHAR), '') AS key_text, loaded_at, count(*) AS copies
FROM raw_teams GROUP BY team_id, season_id, team_name, short_name, abbreviation, stadium_name, city, capacity, country, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'raw_players' AS table_name, coalesce(player_id, '') || '|' || coalesce(CAST(season_id AS VARCHAR), '') || '|' || coalesce(team_id, '') AS key_text, loaded_at, count(*) AS copies
FROM raw_players GROUP BY team_id, season_id, team_name, player_id, display_name, first_name, last_name, position, shirt_num, birth_date, joined_club, nationality, height_cm, weight_kg, preferred_foot, is_loan, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'raw_matches' AS table_name, coalesce(match_id, '') || '|' || coalesce(CAST(season_id AS VARCHAR), '') AS key_text, loaded_at, count(*) AS copies
FROM raw_matches GROUP BY match_id, season_id, matchweek, kickoff, status, result_type, ground, home_team, home_team_id, home_abbr, home_score_ht, home_score, home_redcard, away_team, away_team_id, away_abbr, away_score_ht, away_score, away_redcard, attendance, loaded_at HAVING count(*) > 1
