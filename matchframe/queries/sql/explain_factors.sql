-- uses: fixture_features
WITH fired AS (
    SELECT fixture_id, printf('%.0f', h2h_draw_rate * 100)::INT AS percent,
           [code FOR code IN [
               CASE WHEN ppg_gap <= 0.6::DOUBLE THEN 'form' END,
               CASE WHEN season_points_gap <= 6 THEN 'table' END,
               CASE WHEN season_gd_gap <= 5 THEN 'goal_diff' END,
               CASE WHEN combined_goal_expectation <= 2.6::DOUBLE THEN 'low_scoring' END,
               CASE WHEN h2h_draw_rate >= 0.3::DOUBLE THEN 'h2h' END,
               CASE WHEN bookmaker_draw_prob >= feed_prob THEN 'market_higher' END,
               CASE WHEN bookmaker_draw_prob < feed_prob THEN 'model_higher' END
           ] IF code IS NOT NULL] AS codes
    FROM fixture_features JOIN accepted_fixtures USING (fixture_id)
    WHERE rated
)
SELECT fixture_id, factor_no::INT AS factor_no, coalesce(code, 'fallback') AS factor,
       CASE WHEN code = 'h2h' THEN percent END AS h2h_percent,
       CASE code
           WHEN 'form' THEN 'Little separates the two sides on points from their latest games'
           WHEN 'table' THEN 'They have gathered nearly the same points over the past season'
           WHEN 'goal_diff' THEN 'Their goal differences over the past season are close'
           WHEN 'low_scoring' THEN 'Neither attack has been producing many goals lately'
           WHEN 'h2h' THEN percent || '% of their earlier meetings ended level'
           WHEN 'market_higher' THEN 'Bookmakers rate the draw at least as highly as this forecast'
           WHEN 'model_higher' THEN 'This forecast rates the draw more highly than bookmakers do'
           ELSE 'No single factor stands out; the forecast rests on all of them together'
       END AS sentence
FROM (SELECT *, unnest(codes) AS code, unnest(range(1, greatest(len(codes), 1) + 1)) AS factor_no FROM fired)
