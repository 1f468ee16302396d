WITH numbered AS (
    SELECT *, try_cast(round AS INTEGER) AS round_no FROM sides
    WHERE away_goals IS NOT NULL AND regexp_full_match(round, '[0-9]{1,9}')
),
so_far AS (
    SELECT competition_id, season, r.round_no, team,
           count(*) FILTER (s.round_no <= r.round_no) AS played,
           sum(if(s.round_no <= r.round_no, win, 0))::BIGINT AS wins,
           sum(if(s.round_no <= r.round_no, points, 0))::BIGINT AS points,
           sum(if(s.round_no <= r.round_no, margin, 0))::BIGINT AS goal_diff,
           sum(if(s.round_no <= r.round_no, goals_for, 0))::BIGINT AS goals_scored
    FROM (SELECT DISTINCT competition_id, season, round_no FROM numbered) r
    JOIN numbered s USING (competition_id, season)
    GROUP BY competition_id, season, r.round_no, team
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY competition_id, season, round_no
        ORDER BY points DESC, wins DESC, goal_diff DESC, goals_scored DESC, team)::INTEGER AS place
    FROM so_far
)
SELECT *, lag(place) OVER (PARTITION BY competition_id, season, team ORDER BY round_no) - place
          AS places_gained
FROM ranked
