SELECT competition_id, season, result, count(*) AS matches,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY competition_id, season) AS pct,
       row_number() OVER (PARTITION BY competition_id, season
                          ORDER BY count(*) DESC, result)::INTEGER AS place
FROM matches
GROUP BY competition_id, season, result
