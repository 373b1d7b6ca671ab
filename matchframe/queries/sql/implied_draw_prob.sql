-- uses: clean_results
SELECT match_id, list_count([h, d, a])::INT AS usable_odds,
       CASE WHEN usable_odds > 0 THEN coalesce(h, 0) + coalesce(d, 0) + coalesce(a, 0) END AS overround,
       d / overround AS bookmaker_draw_prob
FROM (
    SELECT match_id,
           CASE WHEN odds_home > 0 THEN 1 / odds_home END AS h,
           CASE WHEN odds_draw > 0 THEN 1 / odds_draw END AS d,
           CASE WHEN odds_away > 0 THEN 1 / odds_away END AS a
    FROM clean_results
)
