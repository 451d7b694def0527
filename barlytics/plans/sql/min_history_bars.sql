SELECT b.* FROM price_bars b
WHERE b.ticker IN (SELECT ticker FROM price_bars GROUP BY ticker HAVING count(*) >= 2)
