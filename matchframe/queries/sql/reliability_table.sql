-- uses: settle_forecasts
SELECT forecaster, least(floor(draw_prob * 10), 9)::INT AS bin_no, count(*) AS forecasts, sum(is_draw)::BIGINT AS draws,
       avg(draw_prob) AS mean_prob, avg(is_draw) AS draw_rate
FROM settle_forecasts
GROUP BY ALL
