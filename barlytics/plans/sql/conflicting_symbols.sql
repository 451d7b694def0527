WITH sheet AS (SELECT company, sector, symbol, upper(regexp_replace(CASE WHEN strpos(symbol, ': ') > 0 THEN regexp_extract(symbol, '.*: (.*)$', 1) ELSE symbol END, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS ticker_key FROM sector_map)
SELECT ticker_key, list_sort(list_distinct(list(sector))) AS sectors, count(*)::BIGINT AS sheet_rows
FROM sheet WHERE symbol IS NOT NULL
GROUP BY ticker_key HAVING count(DISTINCT sector) >= 2
