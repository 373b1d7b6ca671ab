-- uses: run_picks
SELECT board_id, tier, pick_no, run_id, released_at, fixture_id
FROM run_picks
QUALIFY rank() OVER (PARTITION BY board_id, tier ORDER BY released_at DESC, run_id DESC) = 1
