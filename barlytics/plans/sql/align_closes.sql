WITH v AS (
  SELECT DISTINCT ticker, date, open, close, high, low, volume, month
  FROM price_bars WHERE date IS NOT NULL),
u AS (
  SELECT ticker, date, min(open) AS open, min(close) AS close, min(high) AS high,
         min(low) AS low, min(volume) AS volume
  FROM v GROUP BY ticker, date HAVING count(*) = 1),
cal AS (SELECT DISTINCT date FROM u),
tick AS (SELECT DISTINCT ticker FROM u)
SELECT t.ticker, c.date, b.close FROM tick t CROSS JOIN cal c
LEFT JOIN u b ON b.ticker = t.ticker AND b.date = c.date
