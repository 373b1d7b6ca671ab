-- uses: clean_results
SELECT forecast_id, forecaster, match_id, match_date, draw_prob, is_draw,
       row_number() OVER (PARTITION BY forecaster, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1 AS is_latest
FROM (SELECT DISTINCT * FROM forecasts) JOIN clean_results USING (match_id)
WHERE forecaster IS NOT NULL AND NOT isnan(draw_prob) AND draw_prob BETWEEN 0 AND 1
