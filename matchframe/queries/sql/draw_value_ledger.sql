-- uses: settle_forecasts, implied_draw_prob
WITH last_words AS (
    SELECT settle_forecasts.*
    FROM settle_forecasts JOIN (SELECT DISTINCT forecast_id, issued_at FROM forecasts) USING (forecast_id)
    WHERE epoch_us(issued_at) < epoch_us(match_date)
    QUALIFY row_number() OVER (PARTITION BY forecaster, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1
), days AS (
    SELECT forecaster, match_date, count(*) AS bets, sum(is_draw)::BIGINT AS wins,
           sum(CASE WHEN is_draw = 1 THEN round(odds_draw * 100)::BIGINT ELSE 0 END - 100)::BIGINT AS profit
    FROM last_words JOIN implied_draw_prob USING (match_id) JOIN clean_results USING (match_id, match_date, is_draw)
    WHERE odds_draw > 1 AND draw_prob > bookmaker_draw_prob
    GROUP BY ALL
), balances AS (
    SELECT *, sum(profit) OVER (PARTITION BY forecaster ORDER BY match_date)::BIGINT AS balance FROM days
)
SELECT *, greatest(max(balance) OVER (PARTITION BY forecaster ORDER BY match_date), 0) - balance AS drawdown
FROM balances
