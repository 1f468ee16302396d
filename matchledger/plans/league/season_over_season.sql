WITH steps AS (
    SELECT competition_id, season,
           lag(season) OVER (PARTITION BY competition_id ORDER BY season) AS previous_season
    FROM (SELECT DISTINCT competition_id, season FROM matches)
    QUALIFY previous_season IS NOT NULL
),
later AS (
    SELECT steps.*, team, points, matches_played AS played
    FROM steps JOIN records USING (competition_id, season)
),
earlier AS (
    SELECT s.*, team, points AS old_points, matches_played AS old_played
    FROM steps s
    JOIN records r ON r.competition_id = s.competition_id AND r.season = s.previous_season
)
SELECT competition_id, season, team, previous_season,
       CASE WHEN played IS NULL THEN 'left' WHEN old_played IS NULL THEN 'entered'
            ELSE 'stayed' END AS status,
       points / played AS points_per_match,
       old_points / old_played AS previous_points_per_match,
       CASE sign(points * old_played - old_points * played)
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'level' END AS trend
FROM later FULL JOIN earlier USING (competition_id, season, previous_season, team)
