WITH played AS (
    SELECT DISTINCT competition_id, season, team, player_name, s.id, win
    FROM sides s JOIN player_rows USING (competition_id, season, match_url, team)
    WHERE minutes_played > 0
),
teams AS (
    SELECT competition_id, season, team, count(DISTINCT id) AS reported,
           count(DISTINCT id) FILTER (win = 1) AS team_wins
    FROM played GROUP BY competition_id, season, team
),
players AS (
    SELECT competition_id, season, team, player_name,
           count(*) AS appearances, sum(win)::BIGINT AS wins
    FROM played GROUP BY competition_id, season, team, player_name
)
SELECT competition_id, season, team, player_name, appearances, reported - appearances AS missed,
       ((20000 * wins + appearances) // (2 * appearances) * 0.01)::DECIMAL(5, 2)
           AS win_rate_when_plays,
       ((20000 * (team_wins - wins) + missed) // (2 * nullif(missed, 0)) * 0.01)::DECIMAL(5, 2)
           AS win_rate_without
FROM players JOIN teams USING (competition_id, season, team)
