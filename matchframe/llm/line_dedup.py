"""Remove exact and near-duplicate lines using an exact set-similarity join.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008) and uses only built-in Spark functions:

1. Deduplicate lines by token set, keeping the first occurrence.
2. Count token frequencies across those sets, and sort each line's tokens from rare to common.
3. Self-join lines on their prefix tokens, applying the length and positional filters. A bitmap filter
   (Sandes, Teodoro and Melo, 2017) prunes most candidates for short lines, and an extended prefix with several
   required matches (Wang, Li and Feng, 2012) does so for long ones. No filter produces false negatives.
4. Verify Jaccard similarity on the actual tokens, and remove the later line of each matching pair.

One earlier match is enough to resolve a line as a duplicate, so large clusters of near duplicates do not
need an all-pairs comparison. Each line is first compared with the first and the most recent earlier line
that have the same pair of adjacent tokens in frequency order. For tokens with long posting lists, the
unresolved lines are then joined to progressively larger samples of each list. Only the lines still
unresolved are joined to the full lists, in tiles of bounded size.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.frames import document_key, stored
from matchframe.operators import skew

# A token is a 64-bit integer: its frequency bucket, floor(2 * log2(count)), followed by this many bits of its hash.
HASH_BITS = 56

# Similar lines must share one prefix token, plus one more per this many tokens in the shorter line.
TOKENS_PER_REQUIRED_MATCH = 64

# At or above this token frequency, lines with the token are compared with their predecessors first.
FREQUENT_TOKEN_THRESHOLD = 64

# At or above this token frequency, pairs of resolved lines are skipped and the rest of the join is split into tiles.
HOT_TOKEN_THRESHOLD = 2048
TILE_SIZE = 512

# Longer posting lists are first joined to samples. The growth factor is both the initial sample size and its multiplier.
LONG_POSTING_LIST_THRESHOLD = 96
SAMPLE_GROWTH_FACTOR = 16

# Up to this many candidates, broadcast their locations (under 200 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_CANDIDATES = 500_000

# Sets of line ids are stored as paged bitmaps of 64-bit words. The page limit keeps a broadcast under 100 MB.
WORDS_PER_BITMAP_PAGE = 16
MAX_BROADCAST_PAGES = 500_000

POSTING_COLUMNS = ("id", "line", "size", "rest", "low_bits", "high_bits")
FLAT_KEY_COLUMNS = ["content", "id", "unnamed"]
HAMMING_DISTANCE_SQL = "(double(bit_count(low_bits ^ other_low_bits)) + bit_count(high_bits ^ other_high_bits))"


def remove_near_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_column: str | None = None,
    num_counters: int = 1 << 20,
) -> DataFrame:
    """Remove lines from ``docs`` whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by document id, then by position. Earlier lines include those
    in the same document and those that are themselves removed. Tokens are lowercased and delimited by
    spaces, tabs and carriage returns. ``report_column`` receives the 0-based indices of the removed lines.
    Tokens are counted in ``num_counters`` hash slots, ideally a power of two; this only affects performance.

    All rows and other columns are preserved, and empty input gives empty output. Null texts stay null, blank
    lines are kept, and a text with all its lines removed becomes an empty string. Texts and lines are never
    truncated. Null ids sort last. Rows with the same id are ordered by a hash of their text, and rows with
    the same id and text are treated as one document and get the same result.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.1 and 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    doc_key = document_key(id_column, text_column).alias("document")
    texts = docs.select(doc_key, F.col(text_column).alias("text"))

    lines = stored(
        _with_prefixes(_distinct_token_sets(texts), num_counters, min_jaccard)
    )
    unique_lines = (
        _flag_listed_lines(lines, _find_duplicate_lines(lines, texts, min_jaccard))
        .filter("NOT listed")
        .select("place.*")
    )
    # A document's lines are spread across all tasks, so partial aggregation before the shuffle would not help.
    line_indices = _flatten_document_key(unique_lines).repartition(*FLAT_KEY_COLUMNS)
    retained_by_doc = line_indices.groupBy(*FLAT_KEY_COLUMNS).agg(
        F.collect_list("number").alias("kept")
    )

    doc_lines = _flatten_document_key(
        docs.select(doc_key, F.struct("*").alias("row"))
    ).join(retained_by_doc.hint("shuffle_hash"), FLAT_KEY_COLUMNS, "left")
    doc_lines = doc_lines.select(
        "row", "kept", F.split(F.col("row")[text_column], "\n").alias("lines")
    )
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_has_tokens(line), index))
    )
    annotated_docs = doc_lines.withColumn(
        "removed", F.array_except(non_blank_indices, F.coalesce("kept", F.array()))
    )
    output_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(output_indices, lambda index: F.col("lines")[index]), "\n"
    )
    updated_columns = {
        text_column: F.when(F.size("removed") > 0, deduplicated_text).otherwise(
            F.col("row")[text_column]
        )
    }
    if report_column:
        updated_columns[report_column] = F.coalesce("removed", F.array())
    output_columns = {
        name: F.col("row")[name] for name in docs.columns
    } | updated_columns
    return annotated_docs.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def _flatten_document_key(df: DataFrame) -> DataFrame:
    """Flatten the ``document`` struct into ``FLAT_KEY_COLUMNS``, which sort much faster than a struct."""
    # Any placeholder works for a null id, because ``unnamed`` distinguishes it from a real id.
    doc_id = F.coalesce(F.col("document.id").cast("string"), F.lit("")).alias("id")
    return df.select("*", "document.content", doc_id, "document.unnamed").drop(
        "document"
    )


def _flag_listed_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Add a ``listed`` flag to the materialized lines, indicating whether each ``line`` is in ``line_ids``.

    Line ids are consecutive within a file, so a bitmap of any subset takes about one bit per line. That is
    usually small enough to broadcast, whereas a join on the ids would write all the lines to disk again.
    """
    page = F.expr(f"line div {64 * WORDS_PER_BITMAP_PAGE}").alias("page")
    word_index = f"int(line div 64 % {WORDS_PER_BITMAP_PAGE})"
    bit_mask = "shiftleft(1L, int(line % 64))"
    words = (
        F.expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0L))")
        for i in range(WORDS_PER_BITMAP_PAGE)
    )
    pages = stored(line_ids.groupBy(page).agg(F.array(*words).alias("words")))
    pages = pages.hint(
        "broadcast" if pages.count() <= MAX_BROADCAST_PAGES else "shuffle_hash"
    )
    joined = lines.select("*", page).join(pages, "page", "left")
    return joined.selectExpr(
        *lines.columns, f"(nvl(words[{word_index}], 0L) & {bit_mask}) <> 0 AS listed"
    )


def _find_duplicate_lines(
    lines: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return each ``line`` that matches an earlier one. The final join is exact; prior steps only reduce its cost."""
    resolved = _verify_candidates(
        stored(_select_top_candidates(_join_predecessors(lines), min_jaccard)),
        lines,
        texts,
        min_jaccard,
    )
    skewed_tokens = (
        _build_postings(lines)
        .filter(_min_frequency_sql(LONG_POSTING_LIST_THRESHOLD))
        .groupBy("token")
        .agg(F.count("*").alias("holders"))
    )
    skewed_tokens = skewed_tokens.filter(
        f"holders > {LONG_POSTING_LIST_THRESHOLD}"
    ).orderBy(F.desc("holders"), "token")
    skewed_tokens = stored(skewed_tokens.limit(skew.MAX_SKEWED_KEYS))

    sample_size = SAMPLE_GROWTH_FACTOR
    max_postings = skewed_tokens.agg(F.max("holders")).first()[0] or 0
    line_count = lines.count()
    while 4 * sample_size < max_postings:
        signed_lines = _negate_resolved_ids(lines, resolved)
        # Verification scans the texts, so it is only worthwhile if the next sample would yield more pairs than lines.
        if (
            _estimate_candidate_count(
                signed_lines,
                skewed_tokens,
                min_jaccard,
                sample_size * SAMPLE_GROWTH_FACTOR,
            )
            > line_count
        ):
            # Bitmap collisions can rank false positives first, so try several candidates for the few remaining lines.
            candidates_per_line = math.isqrt(sample_size // SAMPLE_GROWTH_FACTOR)
            candidates = stored(
                _select_top_candidates(
                    _join_sampled_postings(
                        signed_lines, skewed_tokens, min_jaccard, sample_size
                    ),
                    min_jaccard,
                    candidates_per_line,
                )
            )
            resolved = stored(
                resolved.union(
                    _verify_candidates(candidates, lines, texts, min_jaccard)
                ).distinct()
            )
        sample_size *= SAMPLE_GROWTH_FACTOR

    signed_lines = _negate_resolved_ids(lines, resolved)
    rare_token_pairs = _join_on_rare_tokens(
        _build_postings(signed_lines).filter(
            f"NOT {_min_frequency_sql(HOT_TOKEN_THRESHOLD)}"
        ),
        min_jaccard,
    )
    # Only lines with a hot token in their prefix are shuffled a second time.
    hot_token_lines = signed_lines.filter(
        _min_frequency_sql(HOT_TOKEN_THRESHOLD, "array_max(prefix)")
    )
    hot_postings = stored(
        _build_postings(hot_token_lines).filter(_min_frequency_sql(HOT_TOKEN_THRESHOLD))
    )
    posting_pairs = rare_token_pairs.unionByName(
        _tiled_join(hot_postings, skewed_tokens, min_jaccard)
    )
    return resolved.union(
        _verify_candidates(
            stored(_find_candidate_pairs(posting_pairs, min_jaccard)),
            lines,
            texts,
            min_jaccard,
        )
    )


def _join_sampled_postings(
    lines: DataFrame, skewed_tokens: DataFrame, min_jaccard: Fraction, sample_size: int
) -> DataFrame:
    """Join each unresolved posting of a skewed token to about ``sample_size`` postings of the same token."""
    skewed_postings = stored(
        _build_postings(lines).join(F.broadcast(skewed_tokens), "token", "left_semi")
    )
    return _tiled_join(skewed_postings, skewed_tokens, min_jaccard, sample_size)


def _estimate_candidate_count(
    lines: DataFrame, skewed_tokens: DataFrame, min_jaccard: Fraction, sample_size: int
) -> float:
    """Estimate from a subset of the lines how many candidates a join to ``sample_size`` postings per token could yield.

    The estimate only decides whether to run an optional pruning step, so it does not affect the result.
    """
    sampled_lines = lines.filter(
        f"pmod(xxhash64('scout', place), {SAMPLE_GROWTH_FACTOR}) = 0"
    )
    sampled_count = (
        _filter_posting_pairs(
            _join_sampled_postings(
                sampled_lines, skewed_tokens, min_jaccard, sample_size
            ),
            min_jaccard,
        )
        .selectExpr("sum(1 / needed)")
        .first()[0]
    )
    return (sampled_count or 0) * SAMPLE_GROWTH_FACTOR**2


def _tokenize_line(line: Column) -> Column:
    """Split a line into tokens, keeping duplicates and empty strings. A single-character delimiter avoids the regex engine."""
    normalized = F.when(
        line.contains("\t") | line.contains("\r"), F.translate(line, "\t\r", "  ")
    ).otherwise(line)
    return F.split(F.lower(normalized), " ")


def _has_tokens(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) != ""


def _distinct_token_sets(texts: DataFrame) -> DataFrame:
    """Return each distinct set of token ``hashes`` with the location (``place``) of its first occurrence."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    hashes = F.transform(_tokenize_line(F.col("text")), lambda token: F.xxhash64(token))
    hashes = F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))
    hashed_lines = lines.filter(_has_tokens(F.col("text"))).select(
        F.struct("document", "number").alias("place"),
        F.sort_array(hashes).alias("hashes"),
    )
    first_occurrences = hashed_lines.groupBy(F.xxhash64("hashes"), "hashes").agg(
        F.min("place").alias("place")
    )
    # The filter stops ``place`` from being pruned, so all consumers reuse one shuffle and texts are tokenized once.
    return first_occurrences.filter("place IS NOT NULL").select("place", "hashes")


def _token_frequency_buckets(token_sets: DataFrame, num_counters: int) -> Column:
    """Return a scalar subquery with a fixed-length array of each hash slot's frequency bucket, floor(2 * log2(count))."""
    # An inner explode would push an empty-set filter below the shuffle, causing a second tokenization.
    slots = token_sets.select(F.explode_outer("hashes").alias("h")).selectExpr(
        f"h & {num_counters - 1} AS slot"
    )
    grouped_slots = slots.union(token_sets.sparkSession.range(num_counters)).groupBy(
        "slot"
    )
    frequency_buckets = grouped_slots.agg(
        F.expr("coalesce(slot * 128 + floor(2 * log2(count(*))), 0) AS entry")
    )
    return frequency_buckets.selectExpr(
        "transform(sort_array(collect_list(entry)), entry -> tinyint(entry % 128))"
    ).scalar()


def _with_prefixes(
    token_sets: DataFrame, num_counters: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each set's positive ``line`` id, ``place``, ``size``, ``prefix``, blocking keys (``marks``) and bitmap."""
    token = f"shiftleft(bigint(classes[int(h & {num_counters - 1})]), {HASH_BITS}) | (h >>> {64 - HASH_BITS})"
    size = "bigint(size(hashes))"
    min_overlap = f"({size} * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    sorted_sets = token_sets.withColumn(
        "classes", _token_frequency_buckets(token_sets, num_counters)
    ).selectExpr(
        "place",
        "hashes",
        f"int({size} - {min_overlap} + {_required_matches_sql(size)}) AS length",
        f"sort_array(transform(hashes, h -> coalesce({token}, 0L))) AS tokens",
        "int(array_position(sort_array(hashes || array(0L)), 0L)) AS middle",
    )
    # Slice in a separate projection so that it uses codegen instead of being interpreted along with the lambdas.
    slice_exprs = [
        "slice(hashes, 1, middle - 1) AS low",
        "slice(hashes, middle, size(hashes)) AS high",
    ]
    bitmap_sql = (
        "aggregate({}, 0L, (bits, h) -> bits ^ shiftleft(1L, int(h & 63)))".format
    )
    return sorted_sets.selectExpr("*", *slice_exprs).selectExpr(
        "place",
        "bigint(size(low)) + size(high) AS size",
        "slice(tokens, 1, length) AS prefix",
        f"array({_token_pair_hash_sql('length - 1')}, {_token_pair_hash_sql('length')}) AS marks",
        f"{bitmap_sql('low')} AS low_bits",
        f"{bitmap_sql('high')} AS high_bits",
        "monotonically_increasing_id() + 1 AS line",
    )


def _token_pair_hash_sql(position: str) -> str:
    """Build SQL for a blocking key that hashes a frequent token together with the next token.

    Near duplicates tend to share the key, and other lines rarely do. The token's frequency bounds how many
    lines can share it, and sets the number of salt buckets used to spread out very common tokens.
    """
    token = f"get(tokens, {position})"
    num_salts = f"ceil(pow(2, shiftright({token}, {HASH_BITS}) / 2) / {TILE_SIZE})"
    blocking_key = f"xxhash64({token}, get(tokens, {position} + 1), pmod(xxhash64(place), {num_salts}))"
    return f"CASE WHEN {_min_frequency_sql(FREQUENT_TOKEN_THRESHOLD, token)} THEN {blocking_key} END"


def _required_matches_sql(size: str) -> str:
    return f"(1 + {size} div {TOKENS_PER_REQUIRED_MATCH})"


def _build_postings(lines: DataFrame) -> DataFrame:
    """Return one row per line and prefix token. ``rest`` counts the tokens after it; ``id`` is the document id."""
    exploded = lines.select(
        "*", "place.document.id", F.posexplode("prefix").alias("position", "token")
    )
    return exploded.withColumn("rest", F.expr("size - position - 1")).select(
        "token", *POSTING_COLUMNS
    )


def _negate_resolved_ids(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Negate the ids of lines already resolved as duplicates."""
    return (
        _flag_listed_lines(lines, resolved)
        .withColumn("line", F.expr("if(listed, -line, line)"))
        .drop("listed")
    )


def _min_frequency_sql(min_frequency: int, token: str = "token") -> str:
    """Build a SQL predicate for tokens that may occur in roughly ``min_frequency`` sets or more."""
    return f"{token} >= {math.floor(2 * math.log2(min_frequency)) << HASH_BITS}"


def _in_index_prefix(min_jaccard: Fraction) -> Column:
    """Check whether a posting is in the index prefix, the leading tokens needed to find all equal or longer matches."""
    p = min_jaccard.numerator
    q = min_jaccard.denominator
    return F.expr(
        f"size - rest <= size * {q - p} div {p + q} + {_required_matches_sql('size')}"
    )


def _add_other_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"other_{name}" for name in POSTING_COLUMNS}
    )


def _bitmap_filter_sql(min_jaccard: Fraction) -> str:
    """Build a SQL predicate on bitmap Hamming distance. Doubles are exact here and avoid a per-pair overflow check."""
    p = min_jaccard.numerator
    q = min_jaccard.denominator
    return f"{HAMMING_DISTANCE_SQL} * {p + q} <= (double(size) + other_size) * {q - p}"


def _filter_posting_pairs(posting_pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the posting pairs that pass all filters, with the later line as ``line`` and its match as ``other_line``.

    A pair is kept only if the line that may be the later one is unresolved, i.e. has a positive id.
    """
    p = min_jaccard.numerator
    q = min_jaccard.denominator
    total_size = "(size + other_size)"
    required_matches = _required_matches_sql("least(size, other_size)")
    length_filter = f"least(size, other_size) * {q} >= greatest(size, other_size) * {p}"
    positional_filter = f"({required_matches} + least(rest, other_rest)) * {p + q} >= {total_size} * {p}"
    later_line = "CASE WHEN id > other_id THEN line WHEN id < other_id OR line < 0 THEN other_line ELSE line END"
    filtered_pairs = posting_pairs.filter(
        f"{_bitmap_filter_sql(min_jaccard)} AND line <> other_line AND {length_filter} AND {positional_filter}"
    )
    return filtered_pairs.filter(f"{later_line} > 0").selectExpr(
        f"{later_line} AS line",
        f"abs(line + other_line - {later_line}) AS other_line",
        f"{required_matches} AS needed",
        f"{HAMMING_DISTANCE_SQL} AS differing",
    )


def _find_candidate_pairs(posting_pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the line pairs that pass the filters on the required number of tokens."""
    match_counts = (
        _filter_posting_pairs(posting_pairs, min_jaccard)
        .groupBy("line", "other_line", "needed")
        .count()
    )
    return match_counts.filter("count >= needed").select("line", "other_line")


def _select_top_candidates(
    posting_pairs: DataFrame, min_jaccard: Fraction, candidates_per_line: int = 1
) -> DataFrame:
    """Hash each line's candidates into ``candidates_per_line`` buckets and keep the nearest bitmap in each."""
    grouped_pairs = _filter_posting_pairs(posting_pairs, min_jaccard).groupBy(
        "line", F.expr(f"pmod(xxhash64(other_line), {candidates_per_line}) AS share")
    )
    return grouped_pairs.agg(
        F.min_by("other_line", "differing").alias("other_line")
    ).drop("share")


def _join_predecessors(lines: DataFrame) -> DataFrame:
    """Pair each line with the first line (likely the original) and the previous line for each of its blocking keys."""
    keyed_lines = lines.selectExpr(
        "*",
        "place.document.*",
        "place.number",
        "size AS rest",
        "explode(marks) AS mark",
    )
    keyed_lines = keyed_lines.dropna(subset="mark")
    other_posting = F.struct(
        *(F.col(name).alias(f"other_{name}") for name in POSTING_COLUMNS)
    )
    window = Window.partitionBy("mark").orderBy(
        F.asc_nulls_last("id"), "content", "number"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_predecessors = keyed_lines.withColumns(
        {
            "first": F.nth_value(other_posting, 1).over(running_window),
            "last": F.lag(other_posting).over(window),
        }
    )
    return with_predecessors.filter("last IS NOT NULL").select(
        *POSTING_COLUMNS, F.inline(F.array("first", "last"))
    )


def _join_on_rare_tokens(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Self-join postings on token, pairing each with the index-prefix postings of shorter or equal-length lines."""
    postings = postings.repartition("token")
    # Unlike a filter, a generator is not pushed below the shuffle, so both join sides can reuse the same exchange.
    index_postings = postings.withColumn(
        "head", F.explode(F.when(_in_index_prefix(min_jaccard), F.array(F.lit(True))))
    )
    posting_pairs = postings.join(
        _add_other_prefix(index_postings).hint("merge"), "token"
    )
    # Evaluate the bitmap filter first because it rejects nearly every pair.
    return posting_pairs.filter(
        f"{_bitmap_filter_sql(min_jaccard)} AND if(size = other_size, line > other_line, size > other_size)"
    )


def _tiled_join(
    postings: DataFrame,
    skewed_tokens: DataFrame,
    min_jaccard: Fraction,
    sample_size: int | None = None,
) -> DataFrame:
    """Join unresolved postings to all postings of the same token, or to about ``sample_size`` for skewed tokens only.

    Two postings are paired only if at least one is in an index prefix. Each skewed token's join is a grid
    with its unresolved lines as rows and all its lines as columns, split into tiles along both axes.
    """
    unresolved_counts = (
        postings.filter("line > 0")
        .join(F.broadcast(skewed_tokens), "token")
        .groupBy("token", "holders")
        .count()
    )
    index_size = f"least(holders, {sample_size})" if sample_size else "holders"
    grid_shapes = unresolved_counts.selectExpr(
        "token",
        "holders",
        f"ceil(count / {TILE_SIZE}) AS down",
        f"ceil({index_size} / {TILE_SIZE}) AS across",
    )
    # A skewed token with no unresolved lines gets no tiles.
    grid_shapes = skewed_tokens.join(grid_shapes, ["token", "holders"], "left").fillna(
        {"down": 0, "across": 1}
    )
    grid_postings = postings.join(
        F.broadcast(grid_shapes), "token", "inner" if sample_size else "left"
    ).fillna(1, ["down", "across"])
    grid_postings = grid_postings.filter("down > 0").withColumn(
        "head", _in_index_prefix(min_jaccard)
    )

    probe_side = grid_postings.filter("line > 0").selectExpr(
        "token",
        *POSTING_COLUMNS,
        "explode(if(head, array(true, false), array(true))) AS head",
        "pmod(xxhash64(line), down) AS tile_row",
        "explode(sequence(0, across - 1)) AS tile_column",
    )
    index_side = grid_postings.filter(
        f"pmod(xxhash64(token, abs(line)), holders) < {sample_size}"
        if sample_size
        else "true"
    ).selectExpr(
        "token",
        *POSTING_COLUMNS,
        "head",
        "explode(sequence(0, down - 1)) AS tile_row",
        "pmod(xxhash64(line), across) AS tile_column",
    )
    posting_pairs = probe_side.join(
        _add_other_prefix(index_side).hint("merge"),
        ["token", "head", "tile_row", "tile_column"],
    )
    return posting_pairs.filter("(id < other_id) IS NOT TRUE").drop(
        "tile_row", "tile_column"
    )


def _verify_candidates(
    candidates: DataFrame, lines: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the later ``line`` of each materialized candidate pair that meets the Jaccard threshold.

    Only lines that appear in a candidate pair are tokenized again.
    """
    candidate_lines = _flag_listed_lines(
        lines, candidates.selectExpr("explode(array(line, other_line)) AS line")
    ).filter("listed")
    lines_by_doc = candidate_lines.groupBy("place.document").agg(
        F.expr("collect_list(struct(line, size, place.number)) AS wanted")
    )
    if candidates.count() <= MAX_BROADCAST_CANDIDATES:
        lines_by_doc = F.broadcast(lines_by_doc)
    candidate_docs = texts.join(lines_by_doc, "document").select(
        "document", F.split("text", "\n").alias("lines"), "wanted"
    )
    line_texts = candidate_docs.select("document", "lines", F.inline("wanted"))
    line_texts = stored(
        line_texts.selectExpr(
            "line", "size", "struct(document, number) AS place", "lines[number] AS text"
        )
    )

    other_line_texts = line_texts.toDF(
        *(f"other_{name}" for name in line_texts.columns)
    )
    pairs = skew.salted_join(candidates, other_line_texts, ["other_line"], "line").join(
        line_texts, "line"
    )
    overlap = F.size(
        F.array_remove(
            F.array_intersect(
                _tokenize_line(F.col("text")), _tokenize_line(F.col("other_text"))
            ),
            "",
        )
    )
    is_similar = (
        overlap.cast("long") * (min_jaccard.numerator + min_jaccard.denominator)
        >= F.expr("size + other_size") * min_jaccard.numerator
    )
    return stored(
        pairs.filter(is_similar)
        .selectExpr("if(place > other_place, line, other_line) AS line")
        .distinct()
    )
