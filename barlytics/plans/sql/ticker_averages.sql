SELECT ticker, avg(close) AS avg_price, avg(volume) AS avg_volume FROM price_bars GROUP BY ticker
