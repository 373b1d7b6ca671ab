-- Result records with their day, or null where it is unreadable.
WITH parts AS (
    SELECT *,
           regexp_extract(trim(date_text, ' '), '^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$', ['d', 'm', 'y']) AS slashed,
           regexp_extract(trim(date_text, ' '), '^(\d{4})-(\d{2})-(\d{2})$', ['y', 'm', 'd']) AS dashed
    FROM match_results
), numbers AS (
    SELECT * EXCLUDE (slashed, dashed),
           CASE WHEN length(slashed.y) = 2 THEN 1970 + (try_cast(slashed.y AS INT) + 30) % 100
                ELSE try_cast(slashed.y || dashed.y AS INT) END AS y,
           slashed.m || dashed.m AS m,
           slashed.d || dashed.d AS d
    FROM parts
)
SELECT * EXCLUDE (y, m, d),
       CASE WHEN y BETWEEN 1678 AND 2261 THEN try_cast(concat_ws('-', y, m, d) AS DATE) END AS match_date
FROM numbers
