-- uses: clean_results
SELECT ['season', 'league', 'all'][1 + grouping(league) + grouping(season)] AS grain, league, season,
       count(*) AS matches, count(*) FILTER (is_draw = 1) AS draws, avg(is_draw) AS draw_rate
FROM clean_results
GROUP BY ROLLUP (league, season)
