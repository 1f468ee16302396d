SELECT new.id AS raw_id, old.id AS replaced_id,
       competition_id, season, match_date, home_team, away_team,
       concat_ws(',',
                 CASE WHEN new.home_goals IS DISTINCT FROM old.home_goals THEN 'home_goals' END,
                 CASE WHEN new.away_goals IS DISTINCT FROM old.away_goals THEN 'away_goals' END,
                 CASE WHEN new.home_xg IS DISTINCT FROM old.home_xg THEN 'home_xg' END,
                 CASE WHEN new.away_xg IS DISTINCT FROM old.away_xg THEN 'away_xg' END,
                 CASE WHEN new.attendance IS DISTINCT FROM old.attendance THEN 'attendance' END
       ) AS changed,
       old.result AS old_result, new.result
FROM results new
JOIN results old USING (competition_id, season, match_date, home_team, away_team)
WHERE old.id < new.id
QUALIFY old.id = max(old.id) OVER (PARTITION BY new.id) AND changed <> ''
