-- Each release file as a JSON object, or null where it isn't one.
SELECT board_id, document, try_cast(document ->> '$.league_draw_rate' AS DOUBLE) AS league_draw_rate
FROM (
    SELECT board_id,
           CASE WHEN NOT json_valid(json_text) THEN NULL WHEN json_type(json_text) = 'OBJECT' THEN json_text::JSON END
               AS document
    FROM release_files
)
