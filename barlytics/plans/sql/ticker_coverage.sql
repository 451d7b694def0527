WITH d AS (SELECT DISTINCT ticker, CAST(date AS DATE) AS day FROM price_bars WHERE date IS NOT NULL),
m AS (SELECT DISTINCT day FROM d),
s AS (SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM d GROUP BY ticker)
SELECT s.ticker, s.first_day, s.last_day, s.days::BIGINT AS days,
       ((SELECT count(*) FROM m WHERE m.day BETWEEN s.first_day AND s.last_day) - s.days)::BIGINT AS missing_days
FROM s
