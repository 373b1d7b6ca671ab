SELECT fixture_id, board_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text BETWEEN '1678' AND '2262'
            THEN try_cast(date_text AS DATE) END AS match_date,
       CASE WHEN coalesce(home, '') = '' OR coalesce(away, '') = '' THEN 'no_team'
            WHEN match_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       coalesce(status = 'ok' AND feed_prob BETWEEN 0 AND 1, false) AS rated
FROM fixtures
