WITH fixtures AS (
    SELECT competition_id, season, h.team AS home_team, a.team AS away_team
    FROM records h JOIN records a USING (competition_id, season)
    WHERE h.team <> a.team
)
SELECT competition_id, season, home_team, away_team, count(m.id) AS matches,
       CASE WHEN count(m.id) > 1 THEN 'replayed' WHEN bool_or(is_listed) THEN 'unusable'
            ELSE 'missing' END AS status
FROM fixtures
LEFT JOIN matches m USING (competition_id, season, home_team, away_team)
LEFT JOIN (SELECT DISTINCT competition_id, season, home_team, away_team, true AS is_listed
           FROM raw_matches) USING (competition_id, season, home_team, away_team)
GROUP BY competition_id, season, home_team, away_team
HAVING count(m.id) <> 1
