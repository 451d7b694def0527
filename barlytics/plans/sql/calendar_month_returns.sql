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
fc AS (SELECT ticker, arg_min(close, date) FILTER (WHERE close IS NOT NULL) AS first_close FROM u GROUP BY ticker),
mc AS (SELECT ticker, strftime(date, '%Y-%m') AS month, arg_max_null(close_filled, date) AS month_close FROM f GROUP BY 1, 2),
mb AS (SELECT mc.*, lag(month) OVER w AS prev_month, lag(month_close) OVER w AS prev_close
       FROM mc WINDOW w AS (PARTITION BY ticker ORDER BY month))
SELECT mb.ticker, mb.month,
       (month_close / nullif(CASE WHEN prev_month IS NULL THEN fc.first_close ELSE prev_close END, 0) - 1) * 100 AS month_return_pct
FROM mb JOIN fc USING (ticker)
