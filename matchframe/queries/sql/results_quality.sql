-- uses: dated_results
SELECT league, season, count(*) AS records,
       count(*) FILTER (fate = 1) AS bad_date,
       count(*) FILTER (fate = 2) AS no_team,
       count(*) FILTER (fate = 3) AS no_goals,
       count(*) FILTER (fate = 4) AS kept,
       count(*) FILTER (fate = 4 AND coalesce(outcome, '') NOT IN ('H', 'D', 'A')) AS no_outcome,
       count(*) FILTER (fate = 4 AND NOT coalesce(isfinite(odds_draw) AND odds_draw > 0, false)) AS no_market
FROM (
    SELECT *, CASE WHEN match_date IS NULL THEN 1
                   WHEN coalesce(home, '') = '' OR coalesce(away, '') = '' THEN 2
                   WHEN home_goals IS NULL OR away_goals IS NULL THEN 3 ELSE 4 END AS fate
    FROM dated_results
)
GROUP BY league, season
