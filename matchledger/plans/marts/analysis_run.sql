SELECT 'team_performance' AS table_name, count(*) AS n_rows,
       coalesce(sum(points), 0)::BIGINT AS control_total
FROM records
UNION ALL
SELECT 'win_factors', 2 * count(*), count(*) FILTER (result <> 'DRAW') FROM matches
UNION ALL
SELECT 'player_impact', count(DISTINCT (player_name, team, position)),
       coalesce(sum(goals), 0)::BIGINT
FROM player_rows JOIN known_teams USING (team)
