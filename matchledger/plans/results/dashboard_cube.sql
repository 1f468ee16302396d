SELECT grouping(competition_id, season, is_weekend)::INTEGER AS rollup_level,
       competition_id, season, is_weekend,
       count(DISTINCT id) AS matches,
       count(DISTINCT id) FILTER (result = 'HOME_WIN') AS home_wins,
       count(DISTINCT id) FILTER (result = 'DRAW') AS draws,
       count(DISTINCT id) FILTER (result = 'AWAY_WIN') AS away_wins,
       count(DISTINCT team) AS teams,
       avg(home_goals::BIGINT + away_goals) AS avg_goals,
       avg(attendance) AS avg_attendance
FROM (SELECT *, isodow(match_date) > 5 AS is_weekend FROM sides)
GROUP BY CUBE (competition_id, season, is_weekend)
HAVING count(*) > 0
