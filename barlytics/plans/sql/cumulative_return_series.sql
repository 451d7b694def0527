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
cum AS (
  SELECT ticker, (arg_max_null(close, date) - arg_min_null(close, date))
                 / nullif(arg_min_null(close, date), 0) * 100 AS return_pct
  FROM u GROUP BY ticker HAVING count(*) >= 2),
top AS (SELECT ticker FROM cum WHERE return_pct IS NOT NULL ORDER BY return_pct DESC, ticker LIMIT 5)
SELECT ticker, date, sum(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_return
FROM r WHERE ticker IN (SELECT ticker FROM top)
