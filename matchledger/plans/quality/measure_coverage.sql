WITH measured AS (
    SELECT 'raw_matches' AS table_name, competition_id, season, measure, value
    FROM raw_matches UNPIVOT INCLUDE NULLS (
        value FOR measure IN (home_goals, away_goals, home_xg, away_xg, attendance))
    UNION ALL
    SELECT 'raw_player_stats', competition_id, season, measure, value
    FROM raw_player_stats UNPIVOT INCLUDE NULLS (
        value FOR measure IN (minutes_played, goals, assists, shots, shots_on_target,
                              passes_completed, passes_attempted, pass_accuracy, dribbles_completed,
                              dribbles_attempted, yellow_cards, red_cards))
    UNION ALL
    SELECT 'raw_advanced_stats', competition_id, season, measure, value
    FROM raw_advanced_stats UNPIVOT INCLUDE NULLS (
        value FOR measure IN (possession, xg, xg_against, shots, shots_on_target, deep_completions,
                              ppda, corners, fouls, offsides))
)
SELECT table_name, competition_id, season, measure, count(*) AS n_rows, count(value) AS n_filled,
       count(*) FILTER (value < 0) AS n_negative,
       min(value)::DECIMAL(18, 2) AS min_value, max(value)::DECIMAL(18, 2) AS max_value
FROM measured
GROUP BY table_name, competition_id, season, measure
