-- uses: run_picks
WITH stays AS (
    SELECT fixture_id, tier, board_id, first(run_id ORDER BY released_at, run_id) AS from_run_id,
           min(released_at) AS shown_from, count(*) AS releases
    FROM run_picks
    WHERE fixture_id IS NOT NULL
    GROUP BY ALL
), rewrites AS (
    SELECT board_id, tier, run_id, released_at, list(fixture_id) AS placed FROM run_picks GROUP BY ALL
), endings AS (
    SELECT fixture_id, tier, run_id AS until_run_id, released_at AS shown_until
    FROM stays JOIN rewrites USING (board_id, tier)
    WHERE (released_at, run_id) > (shown_from, from_run_id) AND NOT list_contains(placed, fixture_id)
    QUALIFY row_number() OVER (PARTITION BY fixture_id, tier ORDER BY released_at, run_id) = 1
)
SELECT fixture_id, tier, board_id, from_run_id, shown_from, until_run_id, shown_until, releases,
       CASE WHEN until_run_id IS NULL THEN 'standing'
            WHEN EXISTS (SELECT 1 FROM run_picks WHERE run_id = until_run_id AND run_picks.fixture_id = stays.fixture_id)
            THEN 'moved' ELSE 'withdrawn' END AS ending
FROM stays LEFT JOIN endings USING (fixture_id, tier)
