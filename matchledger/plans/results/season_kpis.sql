SELECT competition_id, season, count(*) AS matches,
       avg(home_goals::BIGINT + away_goals) AS avg_goals,
       100 * count(*) FILTER (result = 'HOME_WIN') / count(*) AS home_win_pct,
       100 * count(*) FILTER (result = 'AWAY_WIN') / count(*) AS away_win_pct,
       100 * count(*) FILTER (result = 'DRAW') / count(*) AS draw_pct
FROM matches
GROUP BY competition_id, season
