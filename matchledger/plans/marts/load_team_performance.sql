WITH xg AS (
    SELECT competition_id, season, team,
           (100 * sum(xg_for))::BIGINT AS own, count(xg_for) AS n_own,
           (100 * sum(xg_against))::BIGINT AS other, count(xg_against) AS n_other
    FROM sides GROUP BY competition_id, season, team
)
SELECT records.*,
       (sign(own) * ((2 * abs(own) + n_own) // (2 * n_own)) * 0.01)::DECIMAL(5, 2) AS avg_xg_for,
       (sign(other) * ((2 * abs(other) + n_other) // (2 * n_other)) * 0.01)::DECIMAL(5, 2)
           AS avg_xg_against,
       possession AS avg_possession, ppda AS avg_ppda
FROM records
JOIN xg USING (competition_id, season, team)
LEFT JOIN season_rows USING (competition_id, season, team)
