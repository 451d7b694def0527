WITH v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(close) AS close FROM v GROUP BY ticker, date
  HAVING count(*) = 1 AND min(close) > 0 AND ticker <> 'UNKNOWN'),
-- Every month from the first one after a bar to the latest with a bar.
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(date)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS start FROM u),
before AS (
  SELECT start, ticker, count(*) AS bars, max(date) AS latest, arg_min(close, date) AS first_close,
         arg_max(close, date) AS last_close
  FROM months JOIN u ON u.date < start GROUP BY start, ticker),
during AS (
  SELECT date_trunc('month', date) AS start, ticker, arg_max(close, date) AS close FROM u GROUP BY 1, 2),
candidates AS (
  SELECT start, ticker, last_close / first_close - 1 AS score, coalesce(close / last_close - 1, 0) AS ret
  FROM before LEFT JOIN during USING (start, ticker)
  WHERE bars >= 2 AND latest >= start - INTERVAL 1 MONTH),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start ORDER BY round(score, 9) DESC, ticker) AS place FROM candidates),
monthly AS (
  SELECT strftime(start, '%Y-%m') AS month, count(*) AS candidates, avg(ret) FILTER (WHERE place <= 10) AS top_return,
         avg(ret) AS market_return
  FROM ranked GROUP BY start)
SELECT *, 100 * exp(sum(ln(1 + top_return)) OVER (ORDER BY month)) AS top_level,
       100 * exp(sum(ln(1 + market_return)) OVER (ORDER BY month)) AS market_level
FROM monthly
