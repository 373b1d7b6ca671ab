-- uses: read_releases, assign_tiers
WITH tiers AS (
    SELECT board_id, tier, is_new, tier_label, released_at, max(pick_no) AS picks,
           any_value(home) FILTER (pick_no = 1) AS first_home, any_value(away) FILTER (pick_no = 1) AS first_away
    FROM (
        SELECT false AS is_new, * FROM read_releases
        UNION ALL BY NAME
        SELECT true AS is_new, TIMESTAMPTZ '2025-06-01 12:00:00+00' AS released_at, assign_tiers.*, home, away
        FROM assign_tiers LEFT JOIN fixtures USING (fixture_id)
        WHERE tier IN ('1', '2')
    )
    GROUP BY ALL
)
SELECT board_id, tier,
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_tier = 2 THEN 'replaced' ELSE 'added' END AS change_type,
       tier_label, released_at, picks, first_home, first_away, league_draw_rate
FROM tiers LEFT JOIN release_documents USING (board_id)
WINDOW same_tier AS (PARTITION BY board_id, tier)
QUALIFY is_new = max(is_new) OVER same_tier
