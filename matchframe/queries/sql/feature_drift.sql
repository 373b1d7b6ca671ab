-- uses: model_input, scoring_input
WITH names AS (
    SELECT *
    FROM (
        SELECT unnest(['ppg_gap', 'gf_gap', 'ga_gap', 'combined_goal_expectation', 'season_points_gap', 'season_gd_gap',
                       'home_ppg_recent', 'away_ppg_recent', 'h2h_draw_rate', 'bookmaker_draw_prob']) AS feature_name,
               unnest(range(1, 11))::INT AS feature_no
    )
    WHERE feature_no <= coalesce((SELECT max(feature_count) FROM model_input), 9)
), points AS (
    SELECT feature_no, feature_value, true AS scored, filled FROM scoring_input
    UNION ALL
    SELECT unnest(range(1, 11))::INT,
           unnest([ppg_gap, gf_gap, ga_gap, combined_goal_expectation, season_points_gap, season_gd_gap,
                   home_ppg_recent, away_ppg_recent, h2h_draw_rate, bookmaker_draw_prob]), false, false
    FROM model_input
), shares AS (
    SELECT *, sum(scored::INT) OVER up_to / nullif(sum(scored::INT) OVER whole, 0) AS scoring_share,
           sum((NOT scored)::INT) OVER up_to / nullif(sum((NOT scored)::INT) OVER whole, 0) AS usable_share
    FROM points
    WINDOW whole AS (PARTITION BY feature_no),
           up_to AS (PARTITION BY feature_no ORDER BY feature_value RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9 FOLLOWING)
)
SELECT feature_name, feature_no, count(*) FILTER (NOT scored) AS usable_rows, count(*) FILTER (scored) AS scoring_rows,
       count(*) FILTER (filled) AS filled_rows, avg(feature_value) FILTER (NOT scored) AS usable_mean,
       avg(feature_value) FILTER (scored) AS scoring_mean, max(abs(usable_share - scoring_share)) AS distance
FROM names LEFT JOIN shares USING (feature_no)
GROUP BY ALL
