SELECT id AS raw_id, is_home, competition_id, season, match_date, team, opponent,
       if(is_home, 'Casa', 'Fora') AS mando, goals_for, goals_against, xg_for, xg_against,
       outcome AS result, points, win
FROM sides
