-- uses: team_history
WITH games AS (
    SELECT league, season, team_history.* FROM team_history JOIN clean_results USING (match_id)
), tables AS (
    SELECT day.league, day.season, day.match_date, team,
           count(*) OVER (PARTITION BY day.league, day.season, day.match_date)::INT AS table_size,
           rank() OVER (PARTITION BY day.league, day.season, day.match_date
                        ORDER BY sum(points) DESC, sum(gf::BIGINT - ga) DESC, sum(gf) DESC)::INT AS place
    FROM (SELECT DISTINCT league, season, match_date FROM games) AS day
    JOIN games ON games.league = day.league AND games.season = day.season AND games.match_date < day.match_date
    GROUP BY day.league, day.season, day.match_date, team
)
SELECT match_id, coalesce(table_size, 0) AS table_size, home_position, away_position,
       abs(home_position - away_position) AS position_gap
FROM clean_results
LEFT JOIN (SELECT DISTINCT league, season, match_date, table_size FROM tables) USING (league, season, match_date)
LEFT JOIN (SELECT league, season, match_date, team AS home, place AS home_position FROM tables)
    USING (league, season, match_date, home)
LEFT JOIN (SELECT league, season, match_date, team AS away, place AS away_position FROM tables)
    USING (league, season, match_date, away)
WHERE league IS NOT NULL AND season IS NOT NULL
