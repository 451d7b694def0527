WITH sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map),
priced AS (SELECT DISTINCT upper(regexp_replace(ticker, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS k FROM price_bars)
SELECT company, sector, symbol FROM sheet
WHERE symbol IS NULL OR ticker_key NOT IN (SELECT k FROM priced WHERE k IS NOT NULL)
