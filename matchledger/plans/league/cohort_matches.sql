SELECT id AS raw_id, team, competition_id, season, result,
       if(is_home, 'Casa', 'Fora') AS mando, win,
       goals_for AS goals_scored, goals_against AS goals_conceded, avg_possession AS possession,
       shots, shots_on_target, fouls, offsides, shot_accuracy
FROM sides JOIN profile USING (competition_id, season, team)
WHERE place <= 4
