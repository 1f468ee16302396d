WITH halves AS (
    SELECT *, scraped_at >= '2021-07-01' AS in_batch FROM results
    QUALIFY id = max(id) OVER (
        PARTITION BY competition_id, season, match_date, home_team, away_team, in_batch)
)
SELECT m.id AS raw_id, competition_id, season, match_date, home_team, away_team,
       m.home_goals, m.away_goals, m.home_xg, m.away_xg, m.attendance,
       CASE WHEN b.id IS NULL THEN 'kept'
            WHEN t.id IS NULL THEN 'inserted'
            WHEN (m.home_goals, m.away_goals, m.home_xg, m.away_xg, m.attendance) IS DISTINCT FROM
                 (t.home_goals, t.away_goals, t.home_xg, t.away_xg, t.attendance) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM matches m
LEFT JOIN (SELECT * FROM halves WHERE NOT in_batch) t
     USING (competition_id, season, match_date, home_team, away_team)
LEFT JOIN (SELECT * FROM halves WHERE in_batch) b
     USING (competition_id, season, match_date, home_team, away_team)
