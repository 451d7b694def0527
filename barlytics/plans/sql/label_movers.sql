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
mer AS (
  SELECT ticker, strftime(date, '%Y-%m') AS month,
         100 * arg_max(daily_return, date) FILTER (WHERE daily_return IS NOT NULL) AS monthly_return
  FROM r GROUP BY ticker, strftime(date, '%Y-%m')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY monthly_return DESC NULLS LAST, ticker) AS g,
            row_number() OVER (PARTITION BY month ORDER BY monthly_return ASC NULLS LAST, ticker) AS l
  FROM mer),
movers AS (
  SELECT month, monthly_return, ticker, 'Gainer' AS category FROM ranked WHERE g <= 5
  UNION ALL
  SELECT month, monthly_return, ticker, 'Loser' AS category FROM ranked WHERE l <= 5)
SELECT month, ticker, monthly_return, lower(trim(category)) AS clean_category,
       CAST(strptime(month, '%Y-%m') AS DATE) AS month_start,
       strftime(strptime(month, '%Y-%m'), '%B %Y') AS month_year,
       strftime(strptime(month, '%Y-%m'), '%B') AS month_name,
       CAST(year(strptime(month, '%Y-%m')) AS INTEGER) AS year
FROM movers
