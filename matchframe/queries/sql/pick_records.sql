-- uses: explain_factors
SELECT fixture_id, board_id, home, away, accepted_fixtures.match_date,
       printf('%.3f', feed_prob)::DOUBLE AS draw_probability,
       printf('%.3f', feed_prob - (SELECT sum(is_draw) / count(*) FROM clean_results))::DOUBLE + 0 AS vs_baseline,
       CASE WHEN feed_prob >= 0.38::DOUBLE THEN 'High' WHEN feed_prob >= 0.3::DOUBLE THEN 'Medium' ELSE 'Low' END AS confidence,
       factors,
       printf('%.2f', ppg_gap)::DOUBLE AS recent_form_gap_ppg,
       printf('%.1f', season_points_gap)::DOUBLE AS table_points_gap,
       printf('%.2f', combined_goal_expectation)::DOUBLE AS combined_recent_goals,
       printf('%.2f', h2h_draw_rate)::DOUBLE AS head_to_head_draw_rate
FROM accepted_fixtures
JOIN fixture_features USING (fixture_id)
JOIN (SELECT fixture_id, string_agg(factor, ',' ORDER BY factor_no) AS factors FROM explain_factors GROUP BY ALL)
    USING (fixture_id)
