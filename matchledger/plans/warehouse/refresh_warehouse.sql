SELECT table_name, competition_id, season, count(*) AS n_rows, max(id) AS newest_raw_id
FROM (
    SELECT 'fact_matches' AS table_name, competition_id, season, id FROM matches
    UNION ALL
    SELECT 'fact_player_stats', competition_id, season, id
    FROM player_rows JOIN known_teams USING (team)
    UNION ALL
    SELECT 'fact_advanced_stats', competition_id, season, id
    FROM team_rows JOIN known_teams USING (team)
)
GROUP BY table_name, competition_id, season
