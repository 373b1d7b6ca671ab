-- uses: settle_forecasts, tier_places
SELECT forecaster, tier, count(DISTINCT match_date) AS match_days, count(*) AS picks, sum(is_draw)::BIGINT AS draws,
       avg(is_draw) AS hit_rate, avg(draw_prob) AS mean_prob, any_value(base_rate) AS base_rate
FROM (
    SELECT *, avg(is_draw) OVER (PARTITION BY forecaster) AS base_rate,
           row_number() OVER (PARTITION BY forecaster, match_date
                              ORDER BY printf('%.3f', draw_prob)::DOUBLE DESC, match_id) AS place
    FROM settle_forecasts
    WHERE is_latest
) JOIN tier_places USING (place)
GROUP BY forecaster, tier
