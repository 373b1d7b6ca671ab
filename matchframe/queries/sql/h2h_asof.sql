-- uses: accepted_fixtures, pairing_records
SELECT fixture_id, meetings, draws, h2h_draw_rate, last_meeting
FROM accepted_fixtures JOIN pairing_records USING (home, away, match_date)
