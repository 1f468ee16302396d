SELECT s.id AS raw_id, s.is_home, competition_id, season, team, outcome AS result,
       s.xg_for - s.xg_against AS xg_diff, possession,
       if(shots > 0, shot_accuracy, NULL) AS shot_accuracy, ppda, corners, fouls
FROM sides s LEFT JOIN season_rows USING (competition_id, season, team)
