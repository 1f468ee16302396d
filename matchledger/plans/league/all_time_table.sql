WITH clubs AS (
    SELECT team, count(DISTINCT (competition_id, season)) AS league_seasons,
           count(*) AS matches_played, sum(points)::BIGINT AS points, sum(win)::BIGINT AS wins,
           sum(margin)::BIGINT AS goal_diff, sum(goals_for)::BIGINT AS goals_scored
    FROM sides GROUP BY team
),
possession AS (
    SELECT team, (100 * sum(possession))::BIGINT AS total, count(possession) AS n
    FROM season_rows GROUP BY team
)
SELECT team,
       row_number() OVER (ORDER BY points DESC, wins DESC, goal_diff DESC NULLS LAST,
                                   goals_scored DESC NULLS LAST, team) AS place,
       league_seasons, matches_played, points, wins, goal_diff, goals_scored,
       (sign(total) * ((2 * abs(total) + n) // (2 * n)) * 0.01)::DECIMAL(5, 2) AS avg_possession
FROM clubs LEFT JOIN possession USING (team)
