SELECT s.id AS raw_id, team, count(*) AS players, sum(p.goals)::BIGINT AS player_goals,
       goals_for AS team_goals,
       CASE sign(player_goals - team_goals)
            WHEN 0 THEN 'equal' WHEN -1 THEN 'fewer' WHEN 1 THEN 'more'
            ELSE 'unknown' END AS goal_status,
       sum(p.shots)::BIGINT AS player_shots, t.shots AS team_shots,
       team_shots - player_shots AS shot_gap
FROM sides s
JOIN player_rows p USING (competition_id, season, match_url, team)
LEFT JOIN team_rows t USING (competition_id, season, match_url, team)
GROUP BY s.id, team, goals_for, t.shots
