WITH v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(open) AS open, min(close) AS close, min(high) AS high,
         min(low) AS low, min(volume) AS volume
  FROM v GROUP BY ticker, date HAVING count(*) = 1)
SELECT CAST(date AS DATE) AS day, count(*)::BIGINT AS bars,
       sum(CASE WHEN close > open THEN 1 ELSE 0 END)::BIGINT AS green,
       sum(CASE WHEN close <= open THEN 1 ELSE 0 END)::BIGINT AS red
FROM u GROUP BY 1
