WITH v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(open) AS open, min(close) AS close, min(high) AS high,
         min(low) AS low, min(volume) AS volume
  FROM v GROUP BY ticker, date HAVING count(*) = 1),
f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled
  FROM u),
r AS (
  SELECT *, close_filled / nullif(lag(close_filled) OVER (PARTITION BY ticker ORDER BY date), 0) - 1
      AS daily_return
  FROM f),
vol AS (SELECT ticker, stddev_samp(daily_return) AS volatility FROM r GROUP BY ticker)
SELECT ticker, volatility, CAST(row_number() OVER (ORDER BY volatility DESC NULLS LAST, ticker) AS INTEGER) AS rank FROM vol ORDER BY rank LIMIT 10
