-- uses: pairings, clean_results
SELECT p.home, p.away, p.match_date, count(past.match_id) AS meetings, count(*) FILTER (past.outcome = 'D') AS draws,
       CASE WHEN meetings = 0 THEN 0.25 ELSE draws / meetings END AS h2h_draw_rate,
       max(past.match_date) AS last_meeting
FROM pairings AS p
LEFT JOIN clean_results AS past
    ON least(past.home, past.away) = least(p.home, p.away)
    AND greatest(past.home, past.away) = greatest(p.home, p.away)
    AND past.match_date < p.match_date
GROUP BY p.home, p.away, p.match_date
