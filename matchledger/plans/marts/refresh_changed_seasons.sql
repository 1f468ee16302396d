WITH earlier AS (
    SELECT * FROM results WHERE scraped_at < '2022-07-01'
    QUALIFY id = max(id) OVER (
        PARTITION BY competition_id, season, match_date, home_team, away_team
    )
),
first_build AS (
    SELECT competition_id, season, team,
           sum(CASE result WHEN winning THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END)::BIGINT
               AS points_before
    FROM (SELECT *, unnest([home_team, away_team]) AS team,
                 unnest(['HOME_WIN', 'AWAY_WIN']) AS winning FROM earlier)
    GROUP BY competition_id, season, team
)
SELECT competition_id, season, team, matches_played, points, points_before,
       EXISTS (SELECT 1 FROM raw_matches m
               WHERE m.competition_id = r.competition_id AND m.season = r.season
                 AND m.scraped_at >= '2022-07-01') AS refreshed
FROM records r LEFT JOIN first_build USING (competition_id, season, team)
