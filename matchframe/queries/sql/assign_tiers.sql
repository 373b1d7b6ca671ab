-- uses: rank_fixtures, tier_places
SELECT board_id, tier, coalesce(pick_no, 0) AS pick_no, labels.tier_label, fixture_id, draw_probability
FROM (SELECT DISTINCT board_id, unnest(['1', '2', '3']) AS tier FROM fixtures)
JOIN (SELECT DISTINCT tier, tier_label FROM tier_places) AS labels USING (tier)
LEFT JOIN (SELECT * FROM rank_fixtures JOIN tier_places ON place = board_rank) USING (board_id, tier)
