SELECT m.id AS match_raw_id, s.id AS stats_raw_id, team,
       team IS NOT DISTINCT FROM home_team AS is_home,
       if(team = home_team, home_goals, away_goals) AS goals, possession, shots
FROM raw_matches m JOIN raw_advanced_stats s USING (competition_id, season, match_url)
WHERE team IN (home_team, away_team)
  AND s.scraped_at BETWEEN m.scraped_at - INTERVAL 168 HOURS AND m.scraped_at + INTERVAL 168 HOURS
