-- uses: clean_results
WITH teams AS (SELECT DISTINCT league, unnest([home, away]) AS team FROM clean_results WHERE season = '2425')
SELECT league, host.team AS home, guest.team AS away, DATE '2025-08-10' AS match_date
FROM teams AS host JOIN teams AS guest USING (league)
WHERE host.team <> guest.team
