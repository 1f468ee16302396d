WITH totals AS (
    SELECT team, player_name, position,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           10 * greatest(count(pass_accuracy), 1) AS d,
           (300 * sum(goals) + 200 * sum(assists)) * d
               + coalesce(100 * sum(pass_accuracy), 0)::BIGINT AS n
    FROM player_rows JOIN known_teams USING (team)
    GROUP BY team, player_name, position
),
scored AS (
    SELECT *, (sign(n) * ((2 * abs(n) + d) // (2 * d))::BIGINT * 0.01)::DECIMAL(18, 2)
               AS impact_score
    FROM totals WHERE n IS NOT NULL
)
SELECT team,
       row_number() OVER (PARTITION BY team
                          ORDER BY impact_score DESC, player_name, position NULLS LAST)::INTEGER
                              AS place,
       player_name, position, goals, assists, impact_score
FROM scored
QUALIFY place <= 3
