-- uses: run_picks, read_releases
SELECT board_id, tier, pick_no, run_id, released_at, home, away, date_text, draw_probability
FROM (SELECT * FROM run_picks UNION ALL BY NAME SELECT * FROM read_releases)
QUALIFY rank() OVER (PARTITION BY board_id, tier ORDER BY run_id IS NULL, released_at DESC, run_id DESC) = 1
