SELECT 'raw_matches' AS table_name, 'primary_key' AS rule,
       count(*) - count(DISTINCT id) AS violations FROM raw_matches
UNION ALL SELECT 'raw_player_stats', 'primary_key', count(*) - count(DISTINCT id)
          FROM raw_player_stats
UNION ALL SELECT 'raw_advanced_stats', 'primary_key', count(*) - count(DISTINCT id)
          FROM raw_advanced_stats
UNION ALL SELECT 'stored_teams', 'primary_key', count(*) - count(DISTINCT team_id) FROM stored_teams
UNION ALL SELECT 'stored_players', 'primary_key', count(*) - count(DISTINCT player_id)
          FROM stored_players
UNION ALL SELECT 'raw_matches', 'unique',
                 count(*)
                 - count(DISTINCT (competition_id, season, match_date, home_team, away_team))
          FROM raw_matches
UNION ALL SELECT 'raw_player_stats', 'unique', count(*) - (SELECT count(*) FROM player_rows)
          FROM raw_player_stats
UNION ALL SELECT 'raw_advanced_stats', 'unique', count(*) - (SELECT count(*) FROM team_rows)
          FROM raw_advanced_stats
UNION ALL SELECT 'stored_teams', 'unique', count(*) - count(DISTINCT [team_name]) FROM stored_teams
UNION ALL SELECT 'stored_players', 'unique',
                 count(*) - count(DISTINCT (player_name, team_id, position))
          FROM stored_players
UNION ALL SELECT 'raw_matches', 'not_null', count(*)
          FROM raw_matches WHERE home_team IS NULL OR away_team IS NULL
UNION ALL SELECT 'raw_player_stats', 'team_reference', count(team)
          FROM raw_player_stats ANTI JOIN known_teams USING (team)
UNION ALL SELECT 'raw_advanced_stats', 'team_reference', count(team)
          FROM raw_advanced_stats ANTI JOIN known_teams USING (team)
UNION ALL SELECT 'stored_players', 'team_reference', count(team_id)
          FROM stored_players ANTI JOIN stored_teams USING (team_id)
UNION ALL SELECT 'raw_player_stats', 'match_reference', count(match_url)
          FROM raw_player_stats ANTI JOIN raw_matches USING (match_url)
UNION ALL SELECT 'raw_advanced_stats', 'match_reference', count(match_url)
          FROM raw_advanced_stats ANTI JOIN raw_matches USING (match_url)
