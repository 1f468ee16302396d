SELECT DISTINCT match_date AS full_date, strftime(match_date, '%Y%m%d')::BIGINT AS date_id,
       day(match_date)::INTEGER AS day, month(match_date)::INTEGER AS month,
       year(match_date)::INTEGER AS year, quarter(match_date)::INTEGER AS quarter,
       dayofweek(match_date)::INTEGER AS day_of_week, rpad(dayname(match_date), 9, ' ') AS day_name,
       isodow(match_date) > 5 AS is_weekend
FROM raw_matches
WHERE match_date IS NOT NULL
