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
cal AS (SELECT DISTINCT date FROM u),
tick AS (SELECT ticker, min(date) AS first_date FROM u GROUP BY ticker),
grid AS (
  SELECT t.ticker, c.date, b.close
  FROM tick t JOIN cal c ON c.date >= t.first_date
  LEFT JOIN u b ON b.ticker = t.ticker AND b.date = c.date),
gf AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM grid),
ar AS (
  SELECT ticker, date, cf / nullif(lag(cf) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
  FROM gf),
pairs AS (
  SELECT a.ticker AS stock_1, b.ticker AS stock_2, count(*) AS n,
         var_samp(a.ret) AS va, var_samp(b.ret) AS vb, corr(a.ret, b.ret) AS c
  FROM ar a JOIN ar b ON a.date = b.date
  WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL
  GROUP BY 1, 2),
rc AS (
  SELECT stock_1, stock_2, CASE WHEN stock_1 = stock_2 THEN 1.0 ELSE greatest(-1.0, least(1.0, c)) END AS correlation
  FROM pairs WHERE n >= 2 AND va > 0 AND vb > 0),
sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map),
tsec AS (
  SELECT DISTINCT t.ticker, s.sector
  FROM (SELECT DISTINCT stock_1 AS ticker FROM rc) t
  JOIN sheet s ON upper(regexp_replace(t.ticker, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = s.ticker_key WHERE s.sector IS NOT NULL),
spc AS (
  SELECT s1.sector, rc.stock_1, rc.stock_2, rc.correlation
  FROM rc JOIN tsec s1 ON rc.stock_1 = s1.ticker JOIN tsec s2 ON rc.stock_2 = s2.ticker AND s1.sector = s2.sector)
SELECT * FROM spc
