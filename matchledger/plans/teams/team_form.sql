SELECT id AS raw_id, team, competition_id, match_date,
       coalesce(string_agg(outcome[1], '') OVER previous, '') AS form,
       coalesce(sum(points) OVER previous, 0)::INTEGER AS form_points,
       avg(xg_for - xg_against) OVER previous AS form_xg_diff,
       (match_date - max(match_date) OVER previous)::INTEGER AS rest_days
FROM sides
WINDOW previous AS (PARTITION BY competition_id, team ORDER BY match_date, id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
