SELECT * FROM (
  SELECT *, CASE WHEN date IS NULL THEN 'null_date'
                 WHEN close IS NULL THEN 'null_close'
                 WHEN close <= 0 THEN 'bad_close'
                 WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low'
                 WHEN month IS NULL OR month <> strftime(date, '%Y-%m') THEN 'month_mismatch' END AS reason
  FROM price_bars) WHERE reason IS NOT NULL
