-- uses: settle_forecasts, forecast_losses
SELECT forecaster,
       CASE WHEN draw_prob >= 0.38::DOUBLE THEN 'High' WHEN draw_prob >= 0.3::DOUBLE THEN 'Medium' ELSE 'Low' END AS confidence,
       count(*) AS forecasts, sum(is_draw)::BIGINT AS draws, avg(is_draw) AS hit_rate,
       avg(is_draw) / nullif(any_value(base_rate), 0) AS lift
FROM settle_forecasts JOIN forecast_losses USING (forecaster)
GROUP BY ALL
