SELECT year(match_date)::INTEGER AS year, quarter(match_date)::INTEGER AS quarter,
       count(*) AS matches, list_unique(list(home_team) || list(away_team))::BIGINT AS teams,
       count(*) FILTER (result = 'HOME_WIN') AS home_wins,
       sum(home_goals::BIGINT + away_goals)::BIGINT AS goals,
       count(DISTINCT match_date) AS match_days
FROM matches
GROUP BY 1, 2
