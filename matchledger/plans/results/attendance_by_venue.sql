SELECT venue, count(*) AS matches, sum(attendance)::BIGINT AS total_attendance,
       median(attendance::DOUBLE) AS median_attendance, max(attendance) AS record_attendance,
       first(match_date ORDER BY attendance DESC, match_date) AS record_date,
       avg(attendance) FILTER (isodow(match_date) > 5) AS avg_weekend,
       avg(attendance) FILTER (isodow(match_date) <= 5) AS avg_weekday
FROM matches
WHERE attendance > 0 AND venue <> ''
GROUP BY venue
