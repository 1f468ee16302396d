WITH totals AS (
    SELECT competition_id, season, team, player_name, position, count(*) AS n_rows,
           sum(minutes_played)::BIGINT AS minutes,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           10 * greatest(count(pass_accuracy), 1) AS d,
           (300 * sum(goals) + 200 * sum(assists)) * d
               + coalesce(100 * sum(pass_accuracy), 0)::BIGINT AS n
    FROM player_rows
    WHERE team IS NOT NULL
    GROUP BY competition_id, season, team, player_name, position
)
SELECT * EXCLUDE (d, n),
       (sign(n) * ((2 * abs(n) + d) // (2 * d))::BIGINT * 0.01)::DECIMAL(18, 2) AS impact_score
FROM totals
