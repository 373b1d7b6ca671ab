-- uses: release_picks
SELECT * EXCLUDE (pick), pick ->> '$.home' AS home, pick ->> '$.away' AS away, pick ->> '$.date' AS date_text,
       try_cast(pick ->> '$.draw_probability' AS DOUBLE) AS draw_probability,
       try_cast(pick ->> '$.vs_baseline' AS DOUBLE) AS vs_baseline,
       pick ->> '$.confidence' AS confidence,
       CASE WHEN json_type(pick, '$.analysis') = 'ARRAY'
            THEN coalesce(array_to_string(pick ->> '$.analysis[*]', ' | '), '') END AS analysis,
       try_cast(pick ->> '$.supporting_stats.recent_form_gap_ppg' AS DOUBLE) AS recent_form_gap_ppg,
       try_cast(pick ->> '$.supporting_stats.table_points_gap' AS DOUBLE) AS table_points_gap,
       try_cast(pick ->> '$.supporting_stats.combined_recent_goals' AS DOUBLE) AS combined_recent_goals,
       try_cast(pick ->> '$.supporting_stats.head_to_head_draw_rate' AS DOUBLE) AS head_to_head_draw_rate
FROM release_picks
