"""Audit vocabulary divergence between the sources of a corpus, per language.

Each source is modeled as a smoothed distribution over the frequent terms of its language, in fixed
point with a scale of 10^9. Distributions are compared by triangular discrimination (Topsoe, 2000), the
sum of (p - q)^2 / (p + q), which needs no logarithm and so is exact in integer arithmetic.

A single translation table lowercases text and replaces separators with spaces. Term counts are
pre-aggregated within each task, so a frequent term or a large source adds only one row per task to the
shuffle. Counts are stored sparsely: zeros are never materialized.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.arrays import release_memory
from matchframe.llm.frames import stored, utf8_bytes
from matchframe.operators.ordering import top_n_per_group

# Lowercases A-Z and maps every non-letter ASCII character to a space.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()

FIXED_POINT_SCALE = 10**9
GROUP_KEY = ["lang", "source"]

BYTES_AT_ONCE = 1 << 20
COUNTS_AT_ONCE = 2_000_000
ROWS_PER_BATCH = 1 << 16

# Approximate block and shard sizes. Sources are compared in tiles of two source blocks and one term shard.
SOURCES_PER_BLOCK = 32
TERMS_PER_SHARD = 2048


def audit_sources(
    docs: DataFrame,
    least_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    Part 'pair' holds the divergence from every other source in the language. Part 'term' holds the
    source's ``top_terms`` most overrepresented terms, with their divergence from the language as a whole.
    Ranks start at 1 for the largest value, and ties are broken by item in UTF-8 order. Only terms that
    occur in at least ``least_documents`` documents of the language are included, and ``smoothing`` is
    added to each term count (additive smoothing).

    A null text, language or source is treated as an empty string. A source with no terms is still
    compared, and all divergences are 0 in a language with no frequent terms. Texts are never truncated,
    duplicate rows are counted each time, other columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be at least 1.")
    key_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (lang_column, source_column)
    )
    texts = docs.select(*key_columns, utf8_bytes(text_column)).toDF(*GROUP_KEY, "text")
    term_counts = stored(_count_frequent_terms(_partial_counts(texts), least_documents))
    group_totals = stored(_compute_group_totals(texts, term_counts))

    def smoothed_probability(count_expr: str, total_expr: str) -> Column:
        numerator = (
            f"{FIXED_POINT_SCALE} * CAST({count_expr} + {smoothing} AS decimal(20))"
        )
        return F.expr(
            f"1 + {numerator} div greatest({total_expr} + {smoothing} * vocabulary, 1)"
        )

    term_probs = term_counts.join(group_totals, GROUP_KEY).withColumn(
        "p", smoothed_probability("count", "total")
    )
    sort_order = [F.desc("value"), "item"]
    overrepresented = term_probs.withColumn(
        "q", smoothed_probability("lang_count", "lang_total")
    ).filter("p > q")
    overrepresented = overrepresented.selectExpr(
        *GROUP_KEY, "string(term) AS item", "(p - q) * (p - q) div (p + q) AS value"
    )
    pairs = _pairwise_divergences(
        term_probs, group_totals.withColumn("p", smoothed_probability("0", "total"))
    )
    rankings = {
        "pair": pairs.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*sort_order)),
        ),
        "term": top_n_per_group(
            overrepresented, GROUP_KEY, sort_order, top_terms, "rank"
        ),
    }
    labeled_dfs = (
        df.select(*GROUP_KEY, F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in rankings.items()
    )
    return DataFrame.union(*labeled_dfs)


def count_terms(text: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in UTF-8 text. A term is a run of ASCII letters and non-ASCII characters."""
    normalized = text.translate(NORMALIZATION_TABLE)
    counts = Counter()
    start = 0
    while (end := normalized.find(b" ", start + BYTES_AT_ONCE)) > 0:
        counts.update(normalized[start:end].split())
        start = end
    counts.update(normalized[start:].split())
    return counts


def _partial_counts(texts: DataFrame) -> DataFrame:
    """Return partial aggregates of term frequency (``count``) and document frequency (``documents``) per group and ``term``."""

    def count_batch(
        batch: pa.RecordBatch, group_ids: dict[tuple[str, str], int]
    ) -> pa.RecordBatch:
        terms = []
        counts = []
        doc_group_ids = []
        terms_per_doc = []
        for lang, source, text in zip(*batch.to_pydict().values()):
            doc_term_counts = count_terms(text)
            terms += doc_term_counts.keys()
            counts += doc_term_counts.values()
            doc_group_ids.append(group_ids.setdefault((lang, source), len(group_ids)))
            terms_per_doc.append(len(doc_term_counts))
        columns = [
            np.array(doc_group_ids, np.int32).repeat(terms_per_doc),
            pa.array(terms, pa.binary()),
            pa.array(counts, pa.int32()),
        ]
        return pa.record_batch(columns, ["group", "term", "count"])

    def aggregate_buffer(
        buffer: list[pa.RecordBatch], group_ids: dict[tuple[str, str], int]
    ) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(buffer).group_by(
            ["group", "term"], use_threads=False
        )
        sums = grouped.aggregate([("count", "sum"), ([], "count_all")]).sort_by("group")
        key_columns = (
            pa.array(key_values, pa.string()).take(sums["group"])
            for key_values in zip(*group_ids)
        )
        columns = [*key_columns, sums["term"], sums["count_sum"], sums["count_all"]]
        return pa.table(columns, [*GROUP_KEY, "term", "count", "documents"]).to_batches(
            ROWS_PER_BATCH
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, group_ids = [], {}
        for batch in filter(len, batches):
            buffer.append(count_batch(batch, group_ids))
            if sum(map(len, buffer)) >= COUNTS_AT_ONCE:
                yield from aggregate_buffer(buffer, group_ids)
                buffer, group_ids = [], {}
        if buffer:
            yield from aggregate_buffer(buffer, group_ids)
            buffer.clear()
        release_memory()

    return texts.mapInArrow(
        count_partition,
        "lang string, source string, term binary, count long, documents long",
    )


def _count_frequent_terms(partial_counts: DataFrame, least_documents: int) -> DataFrame:
    """Return each group's ``count`` and the ``lang_count`` of every frequent term, using a single shuffle.

    ``leads`` is true for exactly one row per language and term.
    """
    by_term = partial_counts.repartition("lang", "term").groupBy("term", *GROUP_KEY)
    term_counts = by_term.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    term_window = "OVER (PARTITION BY term, lang)"
    totals = term_counts.selectExpr(
        *GROUP_KEY,
        "term",
        "count",
        f"sum(count) {term_window} AS lang_count",
        f"source = min(source) {term_window} AS leads",
        f"sum(documents) {term_window} AS documents",
    )
    return totals.filter(F.col("documents") >= least_documents).drop("documents")


def _compute_group_totals(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return every group's ``total`` of frequent terms, with its language's ``lang_total``, ``vocabulary`` and ``sources``."""
    padded_counts = term_counts.select(*GROUP_KEY, "count", "leads").union(
        texts.selectExpr(*GROUP_KEY, "0L", "false")
    )
    group_totals = padded_counts.groupBy(*GROUP_KEY).agg(
        F.sum("count").alias("total"), F.count_if("leads").alias("led")
    )
    return group_totals.selectExpr(
        *GROUP_KEY,
        "total",
        "sum(total) OVER (PARTITION BY lang) AS lang_total",
        "sum(led) OVER (PARTITION BY lang) AS vocabulary",
        "count(*) OVER (PARTITION BY lang) AS sources",
    )


def _pairwise_divergences(term_probs: DataFrame, unseen_probs: DataFrame) -> DataFrame:
    """Compute each group's divergence (``value``) from every other source (``item``) in its language.

    ``term_probs`` holds the probability ``p`` of each term observed in a group, and ``unseen_probs`` that of any unseen term.
    """
    num_blocks = f"ceil(sources / {SOURCES_PER_BLOCK})"
    num_shards = f"greatest(ceil(vocabulary / {TERMS_PER_SHARD}), 1)"
    common_columns = [
        *GROUP_KEY,
        "sources",
        "vocabulary",
        "p",
        f"pmod(xxhash64(source), {num_blocks}) AS block",
    ]
    term_rows = term_probs.selectExpr(
        *common_columns, "term", f"pmod(xxhash64(term), {num_shards}) AS shard"
    )
    source_rows = unseen_probs.selectExpr(
        *common_columns, "NULL", f"explode(sequence(0, {num_shards} - 1))"
    )
    replicated = term_rows.union(source_rows).withColumn(
        "other", F.expr(f"explode(sequence(0, {num_blocks} - 1))")
    )
    tiled = replicated.selectExpr(
        *GROUP_KEY,
        f"least(block, other) * {num_blocks} + greatest(block, other) AS tile",
        "shard",
        "int(sign(block - other)) AS side",
        "term",
        "p",
        "IF(shard = 0, vocabulary, 0) AS assumed",
    )
    tile_sums = tiled.groupBy("lang", "tile", "shard").applyInArrow(
        _compute_tile_sums, "lang string, a string, b string, value long"
    )
    symmetric_pairs = tile_sums.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )
    return symmetric_pairs.groupBy(*GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_sums(tile: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the divergence of each source pair across two blocks, or within one block.

    The first shard adds a baseline in which all ``assumed`` terms are unseen in both sources. Each shard corrects it for its own terms.
    """
    source_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    sources = source_rows["source"]
    unseen_probs = source_rows["p"].to_numpy()
    sides = source_rows["side"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = unseen_probs[:, None].repeat(len(terms.dictionary), axis=1)
    probs[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["p"].to_numpy()

    left_indices, right_indices = np.nonzero(np.triu(sides[:, None] == -sides, 1))
    values = (source_rows["assumed"][0].as_py() - probs.shape[1]) * _divergence(
        unseen_probs[left_indices], unseen_probs[right_indices]
    )
    for left in np.unique(left_indices):
        values[left_indices == left] += _divergence(
            probs[left], probs[right_indices[left_indices == left]]
        ).sum(axis=1)
    pairs = {
        "lang": source_rows["lang"].take(left_indices),
        "a": sources.take(left_indices),
        "b": sources.take(right_indices),
    }
    return pa.table({**pairs, "value": values})


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
