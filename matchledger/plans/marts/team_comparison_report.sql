WITH listed AS (
    SELECT 'Sporting Quelvoréu' AS team
    UNION SELECT team_name FROM stored_teams WHERE stadium IS NOT NULL
), played AS (
    SELECT * FROM sides SEMI JOIN profile USING (competition_id, season, team)
    WHERE team IN (FROM listed)
), leaders AS (
    SELECT team FROM profile_metrics
    WHERE team IN (FROM listed)
      AND metric IN ('points', 'goals_scored', 'avg_possession', 'shots_on_target', 'shot_accuracy')
    QUALIFY row_number() OVER (PARTITION BY competition_id, season, metric
                               ORDER BY value DESC NULLS LAST, team) = 1
)
SELECT team,
       (SELECT count(*) FROM profile WHERE profile.team = listed.team) AS league_seasons,
       count(id) AS match_rows,
       count(*) FILTER (win = 1 AND is_home) AS home_wins,
       count(*) FILTER (win = 1 AND NOT is_home) AS away_wins,
       sum(goals_for)::BIGINT AS goals_scored,
       sum(goals_against)::BIGINT AS goals_conceded,
       (SELECT count(*) FROM leaders WHERE leaders.team = listed.team) AS first_places,
       (SELECT count(*) FROM played) AS cohort_rows
FROM listed LEFT JOIN played USING (team)
GROUP BY team
