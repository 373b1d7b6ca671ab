-- uses: forecast_errors
SELECT forecaster, count(*) AS forecasts, avg(is_draw) AS base_rate, avg(surprise) AS log_loss, avg(squared_error) AS brier
FROM forecast_errors
GROUP BY forecaster
