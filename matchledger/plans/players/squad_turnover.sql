WITH squads AS (
    SELECT competition_id, season, team, list(DISTINCT player_name) AS names
    FROM raw_player_stats WHERE team IS NOT NULL GROUP BY competition_id, season, team
),
leagues AS (
    SELECT competition_id, season, lag(season) OVER in_order AS previous_season,
           lag(flatten(list(names))) OVER in_order AS previous_names
    FROM squads GROUP BY competition_id, season
    WINDOW in_order AS (PARTITION BY competition_id ORDER BY season)
)
SELECT now.competition_id, now.season, now.team, previous_season,
       len(now.names) AS squad_size,
       len(list_intersect(now.names, old.names)) AS kept,
       squad_size - kept AS arrived,
       len(old.names) - kept AS departed,
       len(list_intersect(now.names, previous_names)) - kept AS arrived_from_rivals
FROM squads now
JOIN leagues USING (competition_id, season)
JOIN squads old
  ON old.competition_id = now.competition_id AND old.season = previous_season
     AND old.team = now.team
