SELECT *
FROM (VALUES (1, '1', 1, 'The Locks'), (2, '1', 2, 'The Locks'), (3, '1', 3, 'The Locks'),
             (4, '2', 1, 'The Watch List'), (5, '2', 2, 'The Watch List'),
             (6, '3', 1, 'Final Calls'), (7, '3', 2, 'Final Calls'), (8, '3', 3, 'Final Calls'))
    AS places(place, tier, pick_no, tier_label)
