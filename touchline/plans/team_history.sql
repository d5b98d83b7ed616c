WITH per_load AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, season_id, loaded_at ORDER BY team_name ASC NULLS FIRST, short_name ASC NULLS FIRST, abbreviation ASC NULLS FIRST, stadium_name ASC NULLS FIRST, city ASC NULLS FIRST, capacity ASC NULLS FIRST, country ASC NULLS FIRST) AS rn
        FROM raw_teams WHERE loaded_at IS NOT NULL
    ) WHERE rn = 1
), marked AS (
    SELECT *, row_number() OVER w = 1 OR (lag(struct_pack(team_name, short_name, abbreviation, stadium_name, city, capacity, country)) OVER w) IS DISTINCT FROM struct_pack(team_name, short_name, abbreviation, stadium_name, city, capacity, country) AS starts
    FROM per_load WINDOW w AS (PARTITION BY team_id, season_id ORDER BY loaded_at)
), versions AS (
    SELECT team_id, season_id, team_name, short_name, abbreviation, stadium_name, city, capacity, country, loaded_at AS valid_from,
        lead(loaded_at) OVER (PARTITION BY team_id, season_id ORDER BY loaded_at) AS valid_to
    FROM marked WHERE starts
)
SELECT *, valid_to IS NULL AS is_current FROM versions
