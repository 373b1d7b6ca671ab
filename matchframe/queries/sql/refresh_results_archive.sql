-- uses: file_matches, clean_results
WITH seasons AS (
    SELECT league, season, origin, count(*) AS matches, count(*) FILTER (is_draw = 1) AS draws,
           sum(home_goals::BIGINT + away_goals)::BIGINT AS goals, min(match_date) AS first_date, max(match_date) AS last_date
    FROM (
        SELECT 'file' AS origin, * FROM file_matches WHERE league IS NOT NULL
        UNION ALL BY NAME SELECT 'store' AS origin, * FROM clean_results
    )
    GROUP BY league, season, origin
)
SELECT league, season, origin, (sum(matches) OVER (PARTITION BY league, season) - matches)::BIGINT AS replaced,
       matches, draws, goals, first_date, last_date
FROM seasons
QUALIFY origin = min(origin) OVER (PARTITION BY league, season)
