WITH lists AS (
    SELECT board_id, CASE WHEN json_valid(json_text) THEN json_extract(json_text, '$[*]') END AS entries FROM fixture_files
)
SELECT board_id, list_no::INT AS list_no, entry ->> '$.home' AS home, entry ->> '$.away' AS away,
       entry ->> '$.date' AS date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text BETWEEN '1678' AND '2262'
            THEN try_cast(date_text AS DATE) END AS match_date,
       CASE WHEN coalesce(home, '') = '' OR coalesce(away, '') = '' THEN 'no_team'
            WHEN match_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT board_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS list_no FROM lists)
