-- uses: settle_forecasts
WITH points AS (
    SELECT DISTINCT forecaster, dense_rank() OVER (PARTITION BY forecaster ORDER BY draw_prob) AS point_no,
           draw_prob AS threshold, count(*) OVER from_top AS flagged, (sum(is_draw) OVER from_top)::BIGINT AS hits,
           sum(is_draw) OVER (PARTITION BY forecaster) AS draws
    FROM settle_forecasts
    WINDOW from_top AS (PARTITION BY forecaster ORDER BY draw_prob DESC)
)
SELECT * EXCLUDE (draws), hits / flagged AS draw_precision, CASE WHEN draws = 0 THEN 1 ELSE hits / draws END AS draw_recall
FROM points
UNION ALL
SELECT forecaster, max(point_no) + 1, NULL, 0, 0, 1, 0 FROM points GROUP BY forecaster
