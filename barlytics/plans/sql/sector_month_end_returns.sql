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
mer AS (
  SELECT ticker, strftime(date, '%Y-%m') AS month,
         100 * arg_max(daily_return, date) FILTER (WHERE daily_return IS NOT NULL) AS monthly_return
  FROM r GROUP BY ticker, strftime(date, '%Y-%m')),
sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map)
SELECT s.sector, m.month, avg(m.monthly_return) AS avg_return, count(m.monthly_return)::BIGINT AS tickers
FROM mer m JOIN sheet s ON upper(regexp_replace(m.ticker, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = s.ticker_key
WHERE s.sector IS NOT NULL GROUP BY s.sector, m.month
