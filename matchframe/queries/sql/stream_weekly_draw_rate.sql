-- uses: arrived_matches
SELECT league, (match_date - (isodow(match_date) - 1)::INT) AS week_start, count(*) AS matches,
       sum(is_draw)::BIGINT AS draws, avg(is_draw) AS draw_rate, max(loaded_at) AS last_loaded_at
FROM arrived_matches
GROUP BY ALL
