SELECT * FROM short_range_forecasts
