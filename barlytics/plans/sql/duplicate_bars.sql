SELECT ticker, date, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows FROM (
  SELECT ticker, date, open, close, high, low, volume, month, count(*) AS n
  FROM price_bars WHERE date IS NOT NULL GROUP BY ALL)
GROUP BY ticker, date HAVING sum(n) >= 2
