SELECT season, s.is_home, outcome AS result, count(*) AS sides, count(t.id) AS with_statistics,
       avg(s.xg_for - s.xg_against) AS avg_xg_diff, avg(possession) AS avg_possession,
       avg(ppda) AS avg_ppda, avg(corners) AS avg_corners, avg(fouls) AS avg_fouls,
       avg(100 * shots_on_target::DOUBLE / nullif(shots, 0)) FILTER (shots > 0) AS avg_shot_accuracy
FROM sides s LEFT JOIN team_rows t USING (competition_id, season, match_url, team)
GROUP BY season, s.is_home, outcome
