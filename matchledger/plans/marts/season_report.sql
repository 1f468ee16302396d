SELECT competition_id, season, count(DISTINCT id) AS matches, count(DISTINCT s.team) AS teams,
       coalesce(any_value(n_rows), 0) AS player_rows,
       avg(home_goals::BIGINT + away_goals) AS avg_goals,
       100 * count(*) FILTER (result = 'HOME_WIN') / count(*) AS home_win_pct,
       100 * count(*) FILTER (result = 'AWAY_WIN') / count(*) AS away_win_pct,
       100 * count(*) FILTER (result = 'DRAW') / count(*) AS draw_pct,
       any_value(p.team) AS leader, any_value(p.points) AS leader_points
FROM sides s
LEFT JOIN (SELECT * FROM profile WHERE place = 1) p USING (competition_id, season)
LEFT JOIN (SELECT competition_id, season, count(*) AS n_rows FROM raw_player_stats GROUP BY ALL)
     USING (competition_id, season)
GROUP BY competition_id, season
