-- uses: model_input
WITH usable AS (
    SELECT count(*) AS n, count(*) FILTER (is_draw = 1) AS d, (n + 4) // 5 AS test_n,
           (2 * test_n * d + n) // (2 * greatest(n, 1)) AS test_d
    FROM model_input
)
SELECT *, draws / nullif(matches, 0) AS draw_rate, (matches - draws) / greatest(draws, 1) AS draw_weight
FROM (
    SELECT 'loaded' AS stage, count(*) AS matches, count(*) FILTER (is_draw = 1) AS draws FROM clean_results
    UNION ALL SELECT 'warmed_up', count(*), count(*) FILTER (is_draw = 1) FROM build_training_table
    UNION ALL SELECT 'usable', n, d FROM usable
    UNION ALL SELECT 'train', n - test_n, d - test_d FROM usable
    UNION ALL SELECT 'test', test_n, test_d FROM usable
)
