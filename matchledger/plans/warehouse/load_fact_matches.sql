SELECT id AS raw_id, min(id) OVER versions AS match_id, competition_id, season, match_date,
       home_team, away_team, round, home_goals, away_goals, home_xg, away_xg, result, venue,
       attendance, referee, match_url
FROM results
WINDOW versions AS (PARTITION BY competition_id, season, match_date, home_team, away_team)
QUALIFY id = max(id) OVER versions
