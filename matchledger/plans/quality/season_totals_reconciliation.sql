WITH counts AS (
    SELECT competition_id, season, team, match_url, measure, value
    FROM team_rows
    UNPIVOT (value FOR measure IN (shots, shots_on_target, deep_completions, corners, fouls,
                                   offsides))
)
SELECT competition_id, season, team, measure, total.value AS season_total,
       sum(part.value)::BIGINT AS match_total, count(*) AS matches,
       season_total - match_total AS gap
FROM counts total JOIN counts part USING (competition_id, season, team, measure)
WHERE total.match_url IS NULL AND part.match_url IS NOT NULL
GROUP BY competition_id, season, team, measure, total.value
