-- uses: scan_result_files
-- The ingested matches, without their ids.
WITH reordered AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(trim(date_text, ' '),
               '^(\d\d?)/(\d\d?)/([7-9]\d)$', '19\3-\2-\1'),
               '^(\d\d?)/(\d\d?)/(\d\d)$', '20\3-\2-\1'),
               '^(\d\d?)/(\d\d?)/(\d{4})$', '\3-\2-\1') AS year_first
    FROM scan_result_files
    WHERE regexp_full_match(trim(date_text, ' '), '\d{4}-\d\d-\d\d|\d\d?/\d\d?/(\d{4}|\d\d)')
)
SELECT file_name, league, season, try_cast(year_first AS DATE) AS match_date, home, away, home_goals, away_goals,
       outcome, odds_home, odds_draw, odds_away, CASE WHEN outcome = 'D' THEN 1 ELSE 0 END AS is_draw
FROM reordered JOIN current_result_files USING (file_name)
WHERE year(try_cast(year_first AS DATE)) BETWEEN 1678 AND 2261
    AND home IS NOT NULL AND away IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL
