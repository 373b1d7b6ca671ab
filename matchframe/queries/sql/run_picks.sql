-- uses: rank_fixtures, tier_places
-- What every accepted run publishes, whether or not a later run replaces it.
WITH runs AS (
    SELECT DISTINCT * FROM release_runs WHERE up_to_tier IN (1, 2, 3)
), ranked AS (
    SELECT run_id, fixture_id, home, away, date_text, draw_probability,
           row_number() OVER (PARTITION BY run_id ORDER BY board_rank) AS place
    FROM runs JOIN rank_fixtures USING (board_id) JOIN fixtures USING (fixture_id)
    WHERE listed_at <= run_at
)
SELECT board_id, tier, coalesce(pick_no, 0) AS pick_no, run_id, run_at AS released_at, fixture_id,
       home, away, date_text, draw_probability
FROM (SELECT *, unnest(range(1, up_to_tier + 1))::VARCHAR AS tier FROM runs)
LEFT JOIN (SELECT * FROM ranked JOIN tier_places USING (place)) USING (run_id, tier)
