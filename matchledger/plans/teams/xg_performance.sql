WITH rated AS (
    SELECT * FROM sides
    WHERE away_goals IS NOT NULL AND home_xg BETWEEN 0 AND 20 AND away_xg BETWEEN 0 AND 20
),
poisson AS (
    SELECT xg, k, exp(-xg::DOUBLE) * pow(xg::DOUBLE, k) / gamma(k + 1) AS p,
           sum(p) OVER (PARTITION BY xg ORDER BY k) - p AS below
    FROM (SELECT xg, unnest(range(100)) AS k FROM (SELECT DISTINCT xg_for AS xg FROM rated))
),
expectations AS (
    SELECT xg_for, xg_against, sum(own.p * (3 * other.below + other.p)) AS expected
    FROM (SELECT DISTINCT xg_for, xg_against FROM rated)
    JOIN poisson own ON own.xg = xg_for
    JOIN poisson other ON other.xg = xg_against AND other.k = own.k
    GROUP BY xg_for, xg_against
)
SELECT competition_id, season, team, count(*) AS matches, sum(goals_for)::BIGINT AS goals,
       sum(xg_for)::DECIMAL(18, 2) AS xg,
       (sum(goals_for)::BIGINT - sum(xg_for))::DECIMAL(18, 2) AS goals_minus_xg,
       sum(points)::BIGINT AS points, sum(expected) AS expected_points
FROM rated JOIN expectations USING (xg_for, xg_against)
GROUP BY competition_id, season, team
