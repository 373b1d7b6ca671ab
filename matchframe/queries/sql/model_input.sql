-- uses: build_training_table
SELECT match_id, (SELECT 9 + (count(bookmaker_draw_prob) > 0)::INT FROM build_training_table) AS feature_count,
       * EXCLUDE (match_id, match_date, min_games_played, is_draw), is_draw
FROM build_training_table
WHERE bookmaker_draw_prob IS NOT NULL OR (SELECT count(bookmaker_draw_prob) = 0 FROM build_training_table)
