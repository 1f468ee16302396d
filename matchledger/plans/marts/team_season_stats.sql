WITH linked AS (
    SELECT t.*, match_id
    FROM team_rows t
    JOIN known_teams USING (team)
    JOIN (SELECT competition_id, season, match_url, max(id) AS match_id FROM matches GROUP BY ALL)
         USING (competition_id, season, match_url)
)
SELECT l.competition_id, l.season, l.team, count(DISTINCT match_id) AS matches_played,
       avg(possession) AS avg_possession, avg(l.xg) AS avg_xg, avg(l.xg_against) AS avg_xg_against,
       avg(l.xg - l.xg_against) AS avg_xg_diff, avg(ppda) AS avg_ppda,
       avg(shot_accuracy) FILTER (shots > 0) AS avg_shot_accuracy,
       count(*) FILTER (outcome = 'WIN') AS wins, count(*) FILTER (outcome = 'DRAW') AS draws,
       count(*) FILTER (outcome = 'LOSS') AS losses
FROM linked l LEFT JOIN sides s ON s.id = l.match_id AND s.team = l.team
GROUP BY l.competition_id, l.season, l.team
