SELECT ticker, date, close FROM price_bars
