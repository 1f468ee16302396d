SELECT column_name, name, count(*) AS estimated_rows,
       (SELECT count(*) FROM raw_player_stats) AS total_rows
FROM (SELECT 'player_name' AS column_name, player_name AS name FROM raw_player_stats
      UNION ALL
      SELECT 'team', team FROM raw_player_stats WHERE team IS NOT NULL)
GROUP BY column_name, name
HAVING 500 * count(*) >= (SELECT count(*) FROM raw_player_stats)
