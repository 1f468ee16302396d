WITH home AS (
    SELECT competition_id, season, home_team AS team, count(*) AS home_games,
           count(*) FILTER (result = 'HOME_WIN') AS home_wins,
           100 * home_wins / home_games AS home_win_rate
    FROM matches GROUP BY competition_id, season, home_team
),
away AS (
    SELECT competition_id, season, away_team AS team, count(*) AS away_games,
           count(*) FILTER (result = 'AWAY_WIN') AS away_wins,
           100 * away_wins / away_games AS away_win_rate
    FROM matches GROUP BY competition_id, season, away_team
)
SELECT *, row_number() OVER (PARTITION BY competition_id, season
                             ORDER BY home_win_rate, team)::INTEGER AS place
FROM home JOIN away USING (competition_id, season, team)
