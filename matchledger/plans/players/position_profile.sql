SELECT season, coalesce(nullif(split_part(position, ',', 1), ''), 'UNKNOWN') AS main_position,
       count(DISTINCT (player_name, team)) AS players,
       sum(minutes_played)::BIGINT AS minutes,
       90 * sum(goals) / sum(minutes_played) FILTER (goals IS NOT NULL) AS goals_per_90,
       90 * sum(assists) / sum(minutes_played) FILTER (assists IS NOT NULL) AS assists_per_90,
       90 * sum(shots) / sum(minutes_played) FILTER (shots IS NOT NULL) AS shots_per_90,
       90 * sum(yellow_cards) / sum(minutes_played) FILTER (yellow_cards IS NOT NULL)
           AS yellow_cards_per_90,
       100 * sum(passes_completed) FILTER (passes_attempted IS NOT NULL)
           / nullif(sum(passes_attempted) FILTER (passes_completed IS NOT NULL), 0)
           AS pass_completion
FROM player_rows
WHERE minutes_played > 0
GROUP BY season, main_position
