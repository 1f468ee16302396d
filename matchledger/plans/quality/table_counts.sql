SELECT 'raw_matches' AS table_name, count(*) AS n_rows FROM raw_matches
UNION ALL SELECT 'raw_player_stats', count(*) FROM raw_player_stats
UNION ALL SELECT 'raw_advanced_stats', count(*) FROM raw_advanced_stats
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'player_stats', count(*) FROM player_rows
UNION ALL SELECT 'team_stats', count(*) FROM team_rows
UNION ALL SELECT 'teams', count(*) FROM known_teams
