WITH mx AS (SELECT ticker, max(date) AS date FROM price_bars WHERE date IS NOT NULL GROUP BY ticker),
lb AS (SELECT b.* FROM price_bars b JOIN mx ON b.ticker = mx.ticker AND b.date = mx.date)
SELECT * FROM lb
