-- uses: read_releases, arrived_matches
SELECT board_id, tier, pick_no, CASE is_draw WHEN 1 THEN 'hit' WHEN 0 THEN 'miss' ELSE 'open' END AS verdict,
       match_id, home_goals, away_goals
FROM read_releases AS p
LEFT JOIN arrived_matches AS m ON m.home = p.home AND m.away = p.away AND m.match_date::VARCHAR = p.date_text
WHERE pick_no > 0
QUALIFY row_number() OVER (PARTITION BY board_id, tier, pick_no ORDER BY loaded_at DESC, match_id DESC) = 1
