-- uses: rank_fixtures, tier_places
SELECT board_id, board_rank, tier, fixture_id, draw_probability FROM rank_fixtures JOIN tier_places ON place = board_rank
