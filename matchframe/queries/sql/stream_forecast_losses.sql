-- uses: forecast_errors
SELECT forecaster, date_trunc('month', match_date)::DATE AS month_start, count(*) AS forecasts,
       avg(is_draw) AS base_rate, avg(surprise) AS log_loss, avg(squared_error) AS brier
FROM forecast_errors
GROUP BY ALL
