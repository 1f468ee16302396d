SELECT scraped_at::DATE AS load_date, count(*) AS n_rows,
       count(*) FILTER (id NOT IN (SELECT id FROM results)) AS unusable,
       count(*) FILTER (scraped_at::DATE - match_date > 14) AS late,
       max(scraped_at::DATE - match_date)::INTEGER AS max_delay_days
FROM raw_matches
GROUP BY load_date
