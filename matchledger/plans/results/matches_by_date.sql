SELECT row_number() OVER (ORDER BY match_date, id) AS seq, match_date, round, home_team, away_team,
       home_goals, away_goals, home_xg, away_xg, home_xg - away_xg AS xg_diff, result, attendance
FROM matches
