-- uses: validate_fixtures
SELECT * EXCLUDE (h, d, a), d / (coalesce(h, 0) + d + coalesce(a, 0)) AS bookmaker_draw_prob
FROM (
    SELECT fixtures.*, match_date, rated,
           CASE WHEN isfinite(odds_home) AND odds_home > 0 THEN 1 / odds_home END AS h,
           CASE WHEN isfinite(odds_draw) AND odds_draw > 0 THEN 1 / odds_draw END AS d,
           CASE WHEN isfinite(odds_away) AND odds_away > 0 THEN 1 / odds_away END AS a
    FROM fixtures JOIN validate_fixtures USING (fixture_id)
    WHERE status = 'ok'
)
