SELECT competition_id, season, place, team, points, wins, draws, losses
FROM profile WHERE place <= 5
