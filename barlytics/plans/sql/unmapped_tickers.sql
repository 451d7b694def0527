WITH sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map)
SELECT ticker, count(*)::BIGINT AS bars FROM price_bars
WHERE upper(regexp_replace(ticker, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) NOT IN (SELECT ticker_key FROM sheet WHERE ticker_key IS NOT NULL)
GROUP BY ticker
