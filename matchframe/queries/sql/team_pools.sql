-- uses: team_history
WITH RECURSIVE links AS (
    SELECT DISTINCT team, opponent FROM team_history
), reached(team, match_id) AS (
    SELECT team, min(match_id) FROM team_history GROUP BY team
    UNION
    SELECT opponent, match_id FROM reached JOIN links USING (team)
), members AS (
    SELECT team, min(match_id) AS pool_id FROM reached GROUP BY team
), pools AS (
    SELECT pool_id, count(*) AS pool_matches, count(DISTINCT league) AS pool_leagues
    FROM clean_results JOIN members ON team = home
    GROUP BY pool_id
)
SELECT team, pool_id, count(*) OVER (PARTITION BY pool_id) AS pool_teams, pool_matches, pool_leagues
FROM members JOIN pools USING (pool_id)
