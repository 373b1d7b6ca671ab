-- uses: fixture_features, build_training_table
SELECT fixture_id, feature_no::INT AS feature_no, feature_name, coalesce(given, 0.25) AS feature_value,
       given IS NULL AS filled
FROM (
    SELECT fixture_id, unnest(range(1, 11)) AS feature_no,
           unnest(['ppg_gap', 'gf_gap', 'ga_gap', 'combined_goal_expectation', 'season_points_gap', 'season_gd_gap',
                   'home_ppg_recent', 'away_ppg_recent', 'h2h_draw_rate', 'bookmaker_draw_prob']) AS feature_name,
           unnest([ppg_gap, gf_gap, ga_gap, combined_goal_expectation, season_points_gap, season_gd_gap,
                   home_ppg_recent, away_ppg_recent, h2h_draw_rate, bookmaker_draw_prob]) AS given
    FROM fixture_features JOIN accepted_fixtures USING (fixture_id)
)
WHERE feature_no <= 9 OR (SELECT count(bookmaker_draw_prob) > 0 FROM build_training_table)
