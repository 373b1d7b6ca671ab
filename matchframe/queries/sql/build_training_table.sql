-- uses: match_features, implied_draw_prob
SELECT match_features.*, is_draw, bookmaker_draw_prob
FROM match_features JOIN clean_results USING (match_id) JOIN implied_draw_prob USING (match_id)
WHERE min_games_played >= 3
