SELECT 'dim_teams' AS table_name, count(*) AS n_rows FROM known_teams
UNION ALL SELECT 'dim_date', count(DISTINCT match_date) FROM raw_matches
UNION ALL SELECT 'dim_players', count(DISTINCT (player_name, k.team, position))
          FROM raw_player_stats p LEFT JOIN known_teams k ON k.team = p.team
UNION ALL SELECT 'fact_matches', count(*) FROM matches
UNION ALL SELECT 'fact_player_stats', count(*) FROM player_rows JOIN known_teams USING (team)
UNION ALL SELECT 'fact_advanced_stats', count(*) FROM team_rows JOIN known_teams USING (team)
