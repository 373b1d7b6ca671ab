-- uses: release_picks
SELECT board_id, tier, coalesce(p.pick_no, 0) AS pick_no,
       CASE WHEN document IS NULL THEN 'error' WHEN p.pick_no IS NULL THEN 'locked'
            WHEN p.pick_no = 0 THEN 'empty' ELSE 'pick' END AS state,
       CASE WHEN state = 'locked' THEN 'Tier ' || tier ELSE tier_label END AS heading,
       round(slots.league_draw_rate * 100)::INT AS baseline_percent,
       (pick ->> '$.home') || ' vs ' || (pick ->> '$.away') AS matchup,
       pick ->> '$.date' AS date_text,
       round(try_cast(pick ->> '$.draw_probability' AS DOUBLE) * 100)::INT AS draw_percent,
       round(try_cast(pick ->> '$.vs_baseline' AS DOUBLE) * 100)::INT AS edge_points,
       CASE WHEN (pick ->> '$.confidence') IN ('High', 'Low') THEN pick ->> '$.confidence'
            WHEN state = 'pick' THEN 'Medium' END AS badge,
       CASE WHEN state = 'pick' THEN coalesce(json_array_length(pick, '$.analysis'), 0)::INT END AS reasons
FROM (
    SELECT *, unnest(CASE WHEN document IS NULL THEN [''] ELSE ['1', '2', '3'] END) AS tier FROM release_documents
) AS slots
LEFT JOIN release_picks AS p USING (board_id, tier)
