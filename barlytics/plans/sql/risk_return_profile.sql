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
vol AS (SELECT ticker, stddev_samp(daily_return) AS volatility FROM r GROUP BY ticker),
sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map),
avgs AS (SELECT ticker, avg(close) AS avg_price, avg(volume) AS avg_volume FROM price_bars GROUP BY ticker),
secs AS (SELECT ticker_key, list_sort(list_distinct(list(sector) FILTER (WHERE sector IS NOT NULL))) AS sectors
         FROM sheet WHERE ticker_key IS NOT NULL GROUP BY ticker_key)
SELECT a.ticker, c.return_pct, v.volatility, a.avg_price, a.avg_volume,
       coalesce(s.sectors, []::VARCHAR[]) AS sectors
FROM avgs a LEFT JOIN cum c USING (ticker) LEFT JOIN vol v USING (ticker)
LEFT JOIN secs s ON upper(regexp_replace(a.ticker, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = s.ticker_key
