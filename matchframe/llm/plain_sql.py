"""Reference implementations of corpus queries in DuckDB SQL, written for clarity over speed. Ids must be unique."""

DEDUPLICATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, passage FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word,
           count(passage) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so it is computed with the standard 256-entry lookup table for polynomial 0xEDB88320.
RESAMPLED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark
), features AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), crc AS (
    SELECT list(list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), byte) ORDER BY byte) AS steps
    FROM range(256) bytes(byte)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(word), '..'), lambda digits: ('0x' || digits)::BIGINT),
        lambda c, byte: xor(c >> 8, steps[(xor(c, byte) & 255) + 1]), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM features), crc
), counts AS (
    SELECT bucket, count(doc_id)::DOUBLE AS s, (count(*) - count(doc_id))::DOUBLE AS t
    FROM features JOIN buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), scored AS (
    SELECT *, ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score
    FROM weighed
), placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features < 20, score DESC, doc_id) AS place,
           10 * count(*) FILTER (n_features >= 20) OVER () // 100 AS quota
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= quota THEN place END AS rank FROM placed
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT + 2 AS in_lang FROM terms GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, in_lang, count(doc_id)::HUGEINT + 2 AS in_source
    FROM sources JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * in_source // sum(in_source) OVER own AS p,
           1 + 1000000000 * in_lang // sum(in_lang) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), summed AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang) LEFT JOIN summed USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE in_source > 2 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
