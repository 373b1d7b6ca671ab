-- uses: pr_curve, forecast_losses
SELECT forecaster, threshold, draw_precision, draw_recall, base_rate
FROM pr_curve JOIN forecast_losses USING (forecaster)
QUALIFY row_number() OVER (PARTITION BY forecaster ORDER BY abs(draw_recall - 0.3::DOUBLE), point_no) = 1
