WITH openings AS (
    SELECT competition_id, season, min(match_date) AS opened FROM matches GROUP BY ALL
),
people AS (
    SELECT DISTINCT competition_id, season, team, player_name, birth_date, birthplace,
           year(opened) - year(birth_date)
               - (strftime(opened, '%m%d') < strftime(birth_date, '%m%d'))::int AS age
    FROM squad_lines LEFT JOIN openings USING (competition_id, season) WHERE team IS NOT NULL
)
SELECT competition_id, season, team, count(*) AS players, count(age) AS known_ages,
       avg(age) AS mean_age, count(*) FILTER (age < 23) AS under_23,
       count(*) FILTER (age > 30) AS over_30
FROM people GROUP BY ALL
