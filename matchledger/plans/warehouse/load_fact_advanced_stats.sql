SELECT id AS raw_id, competition_id, season, team,
       (SELECT max(m.id) FROM matches m
        WHERE m.competition_id = t.competition_id AND m.season = t.season
          AND m.match_url = t.match_url) AS match_raw_id,
       is_home, possession, xg, xg_against, xg - xg_against AS xg_diff, shots, shots_on_target,
       if(shots > 0, shot_accuracy, NULL) AS shot_accuracy,
       deep_completions, ppda, corners, fouls, offsides
FROM team_rows t JOIN known_teams USING (team)
