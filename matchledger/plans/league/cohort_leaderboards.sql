SELECT competition_id, season, metric, team, value::DECIMAL(18, 2) AS metric_value,
       row_number() OVER (PARTITION BY competition_id, season, metric
                          ORDER BY value DESC NULLS LAST, team)::INTEGER AS place,
       if(metric = 'goals_scored', goals_conceded, NULL) AS goals_conceded
FROM profile_metrics JOIN profile USING (competition_id, season, team)
WHERE profile.place <= 4
  AND metric IN ('points', 'goals_scored', 'avg_possession', 'shots_on_target', 'shot_accuracy')
