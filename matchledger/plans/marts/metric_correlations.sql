WITH names AS (
    SELECT metric_name, unnest(['WIN', 'GOALS', 'XG']) AS correlation_with
    FROM (SELECT unnest(['possession', 'shots', 'shots_on_target', 'deep_completions', 'ppda',
                         'corners', 'fouls', 'offsides']) AS metric_name)
),
points AS (
    SELECT metric_name, x, unnest(['WIN', 'GOALS', 'XG']) AS correlation_with,
           unnest([win, goals_for, xg_for]) AS y
    FROM (SELECT win, goals_for, xg_for, t.*
          FROM sides JOIN team_rows t USING (competition_id, season, match_url, team))
    UNPIVOT (x FOR metric_name IN (possession, shots, shots_on_target, deep_completions, ppda,
                                   corners, fouls, offsides))
)
SELECT metric_name, correlation_with,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END::DECIMAL(6, 4)
           AS correlation_value,
       count(y) AS sample_size
FROM names
LEFT JOIN (SELECT * FROM points WHERE y IS NOT NULL) USING (metric_name, correlation_with)
GROUP BY metric_name, correlation_with
