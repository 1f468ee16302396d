SELECT * FROM (
    SELECT 'raw_player_stats' AS table_name, id AS raw_id, competition_id, season, team,
           unnest([
               CASE WHEN least(minutes_played, goals, assists, shots, shots_on_target,
                               passes_completed, passes_attempted, pass_accuracy,
                               dribbles_completed, dribbles_attempted, yellow_cards,
                               red_cards) < 0 THEN 'negative' END,
               CASE WHEN shots_on_target > shots THEN 'shots' END,
               CASE WHEN passes_completed > passes_attempted OR pass_accuracy > 100
                    THEN 'passes' END,
               CASE WHEN dribbles_completed > dribbles_attempted THEN 'dribbles' END,
               CASE WHEN match_url IS NOT NULL AND minutes_played > 135 THEN 'minutes' END,
               CASE WHEN match_url IS NOT NULL AND (yellow_cards > 2 OR red_cards > 1)
                    THEN 'cards' END
           ]) AS fault
    FROM player_rows
    UNION ALL
    SELECT 'raw_advanced_stats', id, competition_id, season, team,
           unnest([
               CASE WHEN least(possession, xg, xg_against, shots, shots_on_target, deep_completions,
                               ppda, corners, fouls, offsides) < 0 THEN 'negative' END,
               CASE WHEN shots_on_target > shots THEN 'shots' END,
               CASE WHEN possession > 100 THEN 'possession' END
           ])
    FROM team_rows
)
WHERE fault IS NOT NULL
