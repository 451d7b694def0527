WITH v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(open) AS open, min(close) AS close, min(high) AS high,
         min(low) AS low, min(volume) AS volume
  FROM v GROUP BY ticker, date HAVING count(*) = 1)
SELECT ticker, CAST(year(date) AS INTEGER) AS year,
       (arg_max_null(close, date) - arg_min_null(close, date)) / nullif(arg_min_null(close, date), 0) * 100 AS return_pct
FROM u GROUP BY ticker, year(date) HAVING count(*) >= 2
