-- uses: release_documents
-- Each pick as JSON; a tier without picks gives one row with pick_no 0.
WITH tiers AS (
    SELECT *, json_extract(body, '$.picks[*]') AS picks
    FROM (
        SELECT *, unnest(json_keys(document, '$.tiers')) AS tier, unnest(json_extract(document, '$.tiers.*')) AS body
        FROM release_documents
    )
    WHERE json_type(body) <> 'NULL'
)
SELECT board_id, tier, pick_no::INT AS pick_no, try_cast(document ->> '$.updated_at' AS TIMESTAMPTZ) AS updated_at,
       league_draw_rate, body ->> '$.label' AS tier_label,
       try_cast(body ->> '$.released_at' AS TIMESTAMPTZ) AS released_at, picks[pick_no] AS pick
FROM (SELECT *, unnest(range(least(len(picks), 1), len(picks) + 1)) AS pick_no FROM tiers)
