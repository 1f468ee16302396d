SELECT competition_id, season, team,
       coalesce(avg(100 * win) FILTER (is_home), 0) AS home_win_rate,
       coalesce(avg(100 * win) FILTER (NOT is_home), 0) AS away_win_rate
FROM sides JOIN profile USING (competition_id, season, team)
WHERE place <= 4
GROUP BY competition_id, season, team
