-- uses: accepted_fixtures
SELECT *, row_number() OVER (PARTITION BY board_id ORDER BY draw_probability DESC, fixture_id) AS board_rank,
       row_number() OVER (ORDER BY draw_probability DESC, fixture_id) AS overall_rank
FROM (SELECT fixture_id, board_id, printf('%.3f', feed_prob)::DOUBLE AS draw_probability FROM accepted_fixtures WHERE rated)
