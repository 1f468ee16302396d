SELECT competition_id, season, round,
       if(regexp_full_match(round, '[0-9]{1,9}'), try_cast(round AS INTEGER), NULL) AS round_no,
       count(*) AS matches, avg(home_goals::BIGINT + away_goals) AS avg_goals, season_avg_goals
FROM matches
JOIN (SELECT competition_id, season, avg(home_goals::BIGINT + away_goals) AS season_avg_goals
      FROM matches GROUP BY competition_id, season) USING (competition_id, season)
WHERE round IS NOT NULL
GROUP BY competition_id, season, round, season_avg_goals
