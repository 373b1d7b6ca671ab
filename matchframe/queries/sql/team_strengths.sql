-- uses: team_history
-- Odd steps rate attack and even steps rate defence.
WITH RECURSIVE ratings(step, team, rating) AS (
    SELECT DISTINCT 0, team, 1::DOUBLE FROM team_history
    UNION ALL
    SELECT step + 1, game.team,
           coalesce((sum(greatest(CASE WHEN step % 2 = 0 THEN gf ELSE ga END, 0))
                     / (SELECT nullif(avg(greatest(gf, 0)), 0) FROM team_history) + 5) / (sum(rating) + 5), 1)
    FROM team_history AS game JOIN ratings ON ratings.team = game.opponent
    WHERE step < 20
    GROUP BY step, game.team
)
SELECT team, games, any_value(rating) FILTER (step = 19) AS attack, any_value(rating) FILTER (step = 20) AS defence
FROM ratings JOIN (SELECT team, count(*) AS games FROM team_history GROUP BY team) USING (team)
GROUP BY team, games
