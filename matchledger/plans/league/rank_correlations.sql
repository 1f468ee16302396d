WITH correlations AS (
    SELECT competition_id, season, metric,
           CASE WHEN count(DISTINCT value) > 1
                 AND count(DISTINCT points) FILTER (value IS NOT NULL) > 1
                THEN round(corr(value, points), 6) + 0 END AS r
    FROM profile_metrics JOIN profile USING (competition_id, season, team)
    WHERE metric <> 'points'
    GROUP BY competition_id, season, metric
)
SELECT *,
       row_number() OVER (PARTITION BY competition_id, season
                          ORDER BY r DESC NULLS LAST, metric)::INTEGER AS place,
       coalesce(abs(r) >= 0.5, false) AS is_strong
FROM correlations
