SELECT match_id, season_id, md5(match_id || CAST(season_id AS VARCHAR)) AS match_season_id FROM (SELECT DISTINCT match_id, season_id FROM raw_matches)
