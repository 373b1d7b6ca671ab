-- uses: clean_results, pairing_records
SELECT match_id, meetings, draws, h2h_draw_rate FROM clean_results JOIN pairing_records USING (home, away, match_date)
