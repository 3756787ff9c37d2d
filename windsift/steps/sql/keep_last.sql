SELECT * FROM best_forecasts
