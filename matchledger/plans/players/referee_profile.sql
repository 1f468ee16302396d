SELECT m.competition_id, referee, count(DISTINCT m.id) AS matches,
       100 * count(DISTINCT m.id) FILTER (result = 'HOME_WIN') / count(DISTINCT m.id)
           AS home_win_pct,
       count(DISTINCT m.id) FILTER (p.id IS NOT NULL) AS reported_matches,
       coalesce(sum(yellow_cards) FILTER (team = home_team), 0)::BIGINT AS home_yellow,
       coalesce(sum(yellow_cards) FILTER (team = away_team), 0)::BIGINT AS away_yellow,
       coalesce(sum(red_cards), 0)::BIGINT AS red_cards
FROM matches m
LEFT JOIN player_rows p
       ON p.competition_id = m.competition_id AND p.season = m.season AND p.match_url = m.match_url
      AND p.team IN (home_team, away_team)
WHERE referee <> ''
GROUP BY m.competition_id, referee
