WITH mx AS (SELECT ticker, max(date) AS date FROM price_bars WHERE date IS NOT NULL GROUP BY ticker),
lb AS (SELECT b.* FROM price_bars b JOIN mx ON b.ticker = mx.ticker AND b.date = mx.date),
v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(open) AS open, min(close) AS close, min(high) AS high,
         min(low) AS low, min(volume) AS volume
  FROM v GROUP BY ticker, date HAVING count(*) = 1),
cum AS (
  SELECT ticker, (arg_max_null(close, date) - arg_min_null(close, date))
                 / nullif(arg_min_null(close, date), 0) * 100 AS return_pct
  FROM u GROUP BY ticker HAVING count(*) >= 2),
b AS (SELECT sum(CASE WHEN close > open THEN 1 ELSE 0 END)::BIGINT AS green_count,
       sum(CASE WHEN close <= open THEN 1 ELSE 0 END)::BIGINT AS red_count FROM lb),
m AS (SELECT avg(close) AS avg_close, avg(volume) AS avg_volume FROM price_bars),
c AS (SELECT avg(return_pct) AS avg_return_pct FROM cum)
SELECT green_count, red_count,
       100.0 * green_count / nullif(green_count + red_count, 0) AS green_pct,
       100.0 * red_count / nullif(green_count + red_count, 0) AS red_pct,
       avg_close, avg_volume, avg_return_pct
FROM b, m, c
