SELECT competition_id, season, a.metric AS metric_a, b.metric AS metric_b,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN round(corr(a.value, b.value), 6) + 0 END AS r,
       count(a.value + b.value) AS n
FROM profile_metrics a JOIN profile_metrics b USING (competition_id, season, team)
GROUP BY competition_id, season, a.metric, b.metric
