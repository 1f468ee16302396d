SELECT competition_id, season, team, matches_played, wins, draws, losses, points,
       goals_scored, goals_conceded
FROM records
