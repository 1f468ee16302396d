SELECT player_name, birth_date, birthplace, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(DISTINCT team) AS clubs
FROM squad_lines WHERE birth_date IS NOT NULL GROUP BY ALL
