-- uses: read_releases
SELECT board_id, tier, max(pick_no) AS picks,
       floor((epoch_us(updated_at) - epoch_us(released_at)) / 1e6)::BIGINT AS age_seconds,
       make_timestamp(epoch_us(released_at))::DATE < make_timestamp(epoch_us(updated_at))::DATE AS stale,
       count(*) FILTER (repeated)::INT AS repeated_picks
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM read_releases AS other
        WHERE other.board_id = own.board_id AND other.tier <> own.tier
            AND other.home = own.home AND other.away = own.away AND other.date_text = own.date_text
    ) AS repeated
    FROM read_releases AS own
)
GROUP BY board_id, tier, updated_at, released_at
