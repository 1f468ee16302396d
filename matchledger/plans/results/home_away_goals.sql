SELECT competition_id, season, count(*) AS matches,
       avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals
FROM matches
GROUP BY competition_id, season
