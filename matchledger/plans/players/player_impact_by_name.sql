WITH players AS (
    SELECT DISTINCT player_name, k.team, position
    FROM player_rows p LEFT JOIN known_teams k ON k.team = p.team
),
credits AS (
    SELECT player_name, count(*) AS matches_played,
           sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
           10 * greatest(count(pass_accuracy), 1) AS d,
           (300 * sum(goals) + 200 * sum(assists)) * d
               + coalesce(100 * sum(pass_accuracy), 0)::BIGINT AS n
    FROM player_rows JOIN known_teams USING (team)
    GROUP BY player_name
)
SELECT player_name, team, position, count(*) OVER (PARTITION BY player_name) AS namesakes,
       matches_played, goals, assists,
       (sign(n) * ((2 * abs(n) + d) // (2 * d))::BIGINT * 0.01)::DECIMAL(18, 2) AS impact_score
FROM players JOIN credits USING (player_name)
