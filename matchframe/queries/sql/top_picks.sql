-- uses: rank_fixtures
SELECT match_date, row_number() OVER (PARTITION BY match_date ORDER BY overall_rank)::INT AS pick_rank,
       fixture_id, home, away, draw_probability
FROM (
    SELECT * FROM rank_fixtures JOIN accepted_fixtures USING (fixture_id)
    QUALIFY row_number() OVER (PARTITION BY match_date, home, away ORDER BY overall_rank) = 1
)
QUALIFY pick_rank <= 8
