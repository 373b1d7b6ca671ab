-- uses: forecast_errors, implied_draw_prob
SELECT forecaster,
       CASE WHEN bookmaker_draw_prob >= draw_prob THEN 'market_higher'
            WHEN bookmaker_draw_prob < draw_prob THEN 'model_higher' ELSE 'no_market' END AS stance,
       count(*) AS forecasts, sum(is_draw)::BIGINT AS draws, avg(squared_error) AS brier,
       avg((bookmaker_draw_prob - is_draw) ** 2) AS market_brier
FROM forecast_errors JOIN implied_draw_prob USING (match_id)
GROUP BY ALL
