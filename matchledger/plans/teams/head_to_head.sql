WITH meetings AS (
    SELECT *, least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
           CASE result WHEN 'HOME_WIN' THEN home_team WHEN 'AWAY_WIN' THEN away_team END AS winner
    FROM matches WHERE away_goals IS NOT NULL
)
SELECT team_a, team_b, count(*) AS meetings,
       count(*) FILTER (winner = team_a) AS a_wins,
       count(*) FILTER (winner IS NULL) AS draws,
       count(*) FILTER (winner = team_b) AS b_wins,
       sum(if(home_team = team_a, home_goals, away_goals))::BIGINT AS a_goals,
       sum(if(home_team = team_b, home_goals, away_goals))::BIGINT AS b_goals,
       max(match_date) AS last_date,
       last(winner ORDER BY match_date, id) AS last_winner
FROM meetings
GROUP BY team_a, team_b
