-- Relations that the plain statements share. DuckDB divides in doubles, so a quotient n / d is
-- rounded in whole hundredths instead: sign(n * d) * ((200 * |n| + |d|) // (2 * |d|)) * 0.01.
WITH results AS (
    SELECT *,
           CASE WHEN home_goals > away_goals THEN 'HOME_WIN'
                WHEN home_goals < away_goals THEN 'AWAY_WIN' ELSE 'DRAW' END AS result
    FROM raw_matches
    WHERE match_date IS NOT NULL AND home_goals IS NOT NULL AND home_team <> away_team
),
matches AS (
    SELECT * FROM results
    QUALIFY id = max(id) OVER (
        PARTITION BY competition_id, season, match_date, home_team, away_team
    )
),
known_teams AS (
    SELECT home_team AS team FROM raw_matches WHERE home_team IS NOT NULL
    UNION
    SELECT away_team FROM raw_matches WHERE away_team IS NOT NULL
),
sides AS (
    SELECT *,
           goals_for::BIGINT - goals_against AS margin,
           CASE WHEN margin > 0 THEN 'WIN' WHEN margin < 0 THEN 'LOSS' ELSE 'DRAW' END AS outcome,
           CASE outcome WHEN 'WIN' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS points,
           (outcome = 'WIN')::INTEGER AS win
    FROM (
        SELECT *, true AS is_home, home_team AS team, away_team AS opponent,
               home_goals AS goals_for,
               away_goals AS goals_against, home_xg AS xg_for, away_xg AS xg_against
        FROM matches
        UNION ALL
        SELECT *, false, away_team, home_team, away_goals, home_goals, away_xg, home_xg FROM matches
    )
),
records AS (
    SELECT competition_id, season, team,
           count(*) AS matches_played,
           count(*) FILTER (outcome = 'WIN') AS wins,
           count(*) FILTER (outcome = 'DRAW') AS draws,
           count(*) FILTER (outcome = 'LOSS') AS losses,
           sum(goals_for)::BIGINT AS goals_scored,
           sum(goals_against)::BIGINT AS goals_conceded,
           sum(margin)::BIGINT AS goal_diff,
           sum(points)::BIGINT AS points,
           ((20000 * wins + matches_played) // (2 * matches_played) * 0.01)::DECIMAL(5, 2)
               AS win_rate
    FROM sides
    GROUP BY competition_id, season, team
),
player_rows AS (
    SELECT * FROM raw_player_stats
    QUALIFY id = max(id) OVER (
        PARTITION BY competition_id, season, match_url, team, player_name, position)
),
team_rows AS (
    SELECT *,
           (sign(shots_on_target) * sign(shots)
            * ((20000 * abs(shots_on_target::BIGINT) + abs(shots::BIGINT))
               // (2 * abs(nullif(shots, 0)::BIGINT))) * 0.01)::DECIMAL(18, 2) AS shot_accuracy
    FROM raw_advanced_stats
    QUALIFY id = max(id) OVER (PARTITION BY competition_id, season, match_url, team)
),
season_rows AS (SELECT * FROM team_rows WHERE match_url IS NULL),
profile AS (
    SELECT records.*, possession AS avg_possession, shots, shots_on_target, fouls, offsides,
           deep_completions, shot_accuracy,
           row_number() OVER (
               PARTITION BY competition_id, season
               ORDER BY points DESC, wins DESC, goal_diff DESC NULLS LAST,
                        goals_scored DESC NULLS LAST, team)::INTEGER AS place
    FROM records JOIN season_rows USING (competition_id, season, team)
),
profile_metrics AS (
    SELECT competition_id, season, team,
           unnest(['points', 'win_rate', 'goals_scored', 'goals_conceded', 'goal_diff',
                   'avg_possession', 'shots', 'shots_on_target', 'shot_accuracy', 'fouls',
                   'offsides']) AS metric,
           unnest([points, win_rate, goals_scored, goals_conceded, goal_diff,
                   avg_possession, shots, shots_on_target, shot_accuracy, fouls,
                   offsides]) AS value
    FROM profile
),
listed AS (
    SELECT competition_id, season, team, player_name, position,
           arg_max(birth_date, id) AS birth_date, birthplace
    FROM player_registrations GROUP BY ALL
),
squad_lines AS (
    SELECT DISTINCT competition_id, season, team, player_name, position,
           coalesce(birth_date, if(fitting = 1, their_date, NULL)) AS birth_date,
           coalesce(birthplace, if(fitting = 1, their_place, NULL)) AS birthplace
    FROM (
        SELECT own.*, min(other.birth_date) AS their_date, min(other.birthplace) AS their_place,
               count(DISTINCT other.birth_date || other.birthplace) AS fitting
        FROM listed own
        LEFT JOIN (FROM listed WHERE birth_date IS NOT NULL AND birthplace IS NOT NULL) other
          ON other.player_name = own.player_name
             AND coalesce(other.birth_date = own.birth_date, other.birthplace = own.birthplace,
                          other.competition_id = own.competition_id AND other.team = own.team)
        GROUP BY ALL
    )
)
