-- uses: pick_records, rank_fixtures
SELECT fixture_id, p.board_id, board_rank,
       printf('%.1f%% (%s)  %s vs %s (%s)', p.draw_probability * 100, confidence, home, away, match_date::VARCHAR) AS headline,
       CASE WHEN vs_baseline >= 0 THEN '+' ELSE '-' END || round(abs(vs_baseline) * 100)::INT || 'pp vs league average'
           AS edge_text,
       reason_count, reasons
FROM pick_records AS p
JOIN rank_fixtures USING (fixture_id)
JOIN (
    SELECT fixture_id, count(*)::INT AS reason_count, string_agg(sentence, chr(10) ORDER BY factor_no) AS reasons
    FROM explain_factors
    GROUP BY fixture_id
) USING (fixture_id)
