-- uses: dated_results
SELECT match_id, league, season, match_date, home, away, home_goals, away_goals, outcome,
       CASE WHEN isfinite(odds_home) THEN odds_home END AS odds_home,
       CASE WHEN isfinite(odds_draw) THEN odds_draw END AS odds_draw,
       CASE WHEN isfinite(odds_away) THEN odds_away END AS odds_away,
       CASE WHEN outcome = 'D' THEN 1 ELSE 0 END AS is_draw
FROM dated_results
WHERE match_date IS NOT NULL AND home <> '' AND away <> '' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
