-- uses: settle_published_picks
SELECT tier, count(*) AS picks, count(match_id) AS settled, count(*) FILTER (verdict = 'hit') AS hits,
       hits / nullif(settled, 0) AS hit_rate, avg(draw_probability) FILTER (match_id IS NOT NULL) AS mean_probability
FROM settle_published_picks JOIN read_releases USING (board_id, tier, pick_no)
GROUP BY tier
