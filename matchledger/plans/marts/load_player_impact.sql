WITH totals AS (
    SELECT player_name, team, position, count(*) AS matches_played,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           (100 * sum(pass_accuracy))::BIGINT AS passing, count(pass_accuracy) AS passers,
           -- In units of 1e-18 percent, fine enough to tell ties apart after rounding to 1e-12.
           sum(shots_on_target * 100000000000000000000 // nullif(shots, 0)) FILTER (shots > 0)
               // count(shots_on_target) FILTER (shots > 0) AS shooting,
           10 * greatest(passers, 1) AS d,
           (300 * sum(goals) + 200 * sum(assists)) * d + coalesce(passing, 0) AS n
    FROM player_rows JOIN known_teams USING (team)
    GROUP BY player_name, team, position
)
SELECT player_name, team, position, matches_played, goals, assists,
       goals + assists AS goal_contributions,
       (sign(passing) * ((2 * abs(passing) + passers) // (2 * passers)) * 0.01)::DECIMAL(5, 2)
           AS avg_pass_accuracy,
       (sign(shooting) * ((abs(shooting) + 5000000000500000) // 10000000000000000)::BIGINT
           * 0.01)::DECIMAL(18, 2) AS avg_shot_accuracy,
       NULL::DECIMAL(5, 2) AS win_rate_when_plays,
       (sign(n) * ((2 * abs(n) + d) // (2 * d))::BIGINT * 0.01)::DECIMAL(18, 2) AS impact_score
FROM totals
