WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY competition_id, team ORDER BY match_date, id) AS n,
           count(*) OVER (PARTITION BY competition_id, team) AS played
    FROM sides
),
members AS (
    SELECT *, n - row_number() OVER (PARTITION BY competition_id, team, kind ORDER BY n) AS run
    FROM history
    JOIN (VALUES ('WIN', 'winning'), ('WIN', 'unbeaten'), ('DRAW', 'unbeaten'), ('LOSS', 'losing'))
         AS kinds (outcome, kind) USING (outcome)
)
SELECT competition_id, team, kind, count(*) AS run_length, min(match_date) AS first_date,
       max(match_date) AS last_date, bool_or(n = played) AS is_current
FROM members
GROUP BY competition_id, team, kind, run
QUALIFY row_number() OVER (PARTITION BY competition_id, team, kind ORDER BY count(*) DESC, run) = 1
