-- uses: clean_results, team_history, team_strengths
WITH standing AS (
    SELECT league, team, count(*) AS played, sum(points)::BIGINT AS points, attack, defence
    FROM team_history JOIN clean_results USING (match_id) JOIN team_strengths USING (team)
    WHERE season = '2425' AND league IS NOT NULL
    GROUP BY league, team, attack, defence
    HAVING count(*) >= 3
), usual AS (
    SELECT avg(greatest(home_goals, 0)) AS hosts, avg(greatest(away_goals, 0)) AS guests FROM clean_results
), unplayed AS (
    SELECT host.league, host.team AS home, guest.team AS away,
           least(greatest(host.attack * guest.defence * hosts, 0.3), 10) AS home_mean,
           least(greatest(guest.attack * host.defence * guests, 0.3), 10) AS away_mean
    FROM standing AS host JOIN standing AS guest ON host.league = guest.league AND host.team <> guest.team, usual
    WHERE NOT EXISTS (
        SELECT 1 FROM clean_results AS result
        WHERE season = '2425' AND result.league = host.league AND home = host.team AND away = guest.team)
), chances AS (
    SELECT league, home, away,
           sum(chance) FILTER (scored > conceded) AS home_win, sum(chance) FILTER (scored = conceded) AS draw,
           sum(chance) FILTER (scored < conceded) AS away_win
    FROM (
        SELECT *, exp(scored * ln(home_mean) - home_mean - lgamma(scored + 1)
                      + conceded * ln(away_mean) - away_mean - lgamma(conceded + 1)) AS chance
        FROM unplayed, range(51) AS home_goals(scored), range(51) AS away_goals(conceded))
    GROUP BY league, home, away
), projected AS (
    SELECT standing.league, team, played, points, count(draw) AS remaining, coalesce(sum(draw), 0) AS expected_draws,
           points + coalesce(sum(draw + 3 * CASE WHEN team = home THEN home_win ELSE away_win END), 0) AS projected_points
    FROM standing LEFT JOIN chances ON standing.league = chances.league AND team IN (home, away)
    GROUP BY standing.league, team, played, points
)
SELECT *, (SELECT 1 + count(*) FROM projected AS other
           WHERE other.league = own.league AND other.projected_points > own.projected_points + 0.0001
          )::INT AS projected_position
FROM projected AS own
