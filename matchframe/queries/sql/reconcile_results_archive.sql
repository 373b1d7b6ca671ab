-- uses: file_matches, clean_results
WITH records AS (
    SELECT *, true AS in_file FROM file_matches WHERE league IS NOT NULL
    UNION ALL BY NAME
    SELECT *, false AS in_file FROM clean_results SEMI JOIN file_matches USING (league, season)
), sides AS (
    SELECT league, season, match_date, home, away,
           count(*) FILTER (in_file) AS file_copies, count(*) FILTER (NOT in_file) AS stored_copies,
           list_sort(list(DISTINCT (home_goals, away_goals, outcome)) FILTER (in_file)) AS file_results,
           list_sort(list(DISTINCT (home_goals, away_goals, outcome)) FILTER (NOT in_file)) AS stored_results,
           list_sort(list(DISTINCT (odds_home, odds_draw, odds_away)) FILTER (in_file)) AS file_odds,
           list_sort(list(DISTINCT (odds_home, odds_draw, odds_away)) FILTER (NOT in_file)) AS stored_odds
    FROM records
    GROUP BY ALL
)
SELECT league, season, match_date, home, away, file_copies, stored_copies,
       CASE WHEN stored_copies = 0 THEN 'file_only' WHEN file_copies = 0 THEN 'store_only'
            WHEN file_results IS DISTINCT FROM stored_results THEN 'result_differs'
            WHEN file_odds IS DISTINCT FROM stored_odds THEN 'odds_differ'
            WHEN file_copies <> stored_copies THEN 'copies_differ' ELSE 'same' END AS verdict
FROM sides
