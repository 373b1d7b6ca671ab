-- uses: build_training_table
WITH rules AS (
    SELECT is_draw, [ppg_gap <= 0.6::DOUBLE, season_points_gap <= 6, season_gd_gap <= 5,
                     combined_goal_expectation <= 2.6::DOUBLE, h2h_draw_rate >= 0.3::DOUBLE] AS fires
    FROM build_training_table
), factors AS (
    SELECT unnest(['form', 'table', 'goal_diff', 'low_scoring', 'h2h', 'fallback']) AS factor, unnest(range(1, 7)) AS place
)
SELECT factor, count(*) FILTER (fires) AS fired, count(*) FILTER (fires AND is_draw = 1) AS draws,
       avg(is_draw) FILTER (fires) AS draw_rate, avg(is_draw) FILTER (NOT fires) AS other_draw_rate
FROM factors
LEFT JOIN (
    SELECT is_draw, unnest(range(1, 7)) AS place, unnest(fires || [NOT list_bool_or(fires)]) AS fires FROM rules
) USING (place)
GROUP BY factor
