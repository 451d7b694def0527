WITH f AS (
  SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', '') AS ticker,
         string_split(replace(content, chr(13), ''), chr(10)) AS lines
  FROM bar_files),
l AS (SELECT ticker, unnest(lines[2:]) AS line FROM f),
p AS (SELECT ticker, string_split(line, ',') AS x FROM l WHERE trim(line) <> ''),
csv AS (
  SELECT ticker,
         TRY_CAST(NULLIF(x[1], '') AS TIMESTAMP) AS date,
         TRY_CAST(NULLIF(x[2], '') AS DOUBLE) AS open,
         TRY_CAST(NULLIF(x[3], '') AS DOUBLE) AS close,
         TRY_CAST(NULLIF(x[4], '') AS DOUBLE) AS high,
         TRY_CAST(NULLIF(x[5], '') AS DOUBLE) AS low,
         TRY_CAST(NULLIF(x[6], '') AS BIGINT) AS volume
  FROM p),
bars AS (
  SELECT ticker, date, open, close, high, low, volume FROM price_bars
  UNION ALL
  SELECT * FROM csv)
SELECT ticker, date, open, close, high, low, volume, strftime(date, '%Y-%m') AS month FROM bars
