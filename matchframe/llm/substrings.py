"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every residue modulo the
period (Burkhardt and Kärkkäinen, 2003). Two copies of a passage therefore reach a cover position at
the same word offset, wherever they start, and that offset is less than the period.

1. Hash a short word n-gram, called an anchor, at the cover positions only.
2. Align every occurrence of a shared anchor with its first occurrence, and extend the match in both
   directions by comparing words. Texts are fetched in pages, and only pages with a shared anchor.
3. An occurrence that diverges from the first one may still match another occurrence. These branches
   are compared by grouping on their 128-bit digests, which avoids pairwise comparisons.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import flat_map_rows, stored, utf8_bytes
from matchframe.operators.skew import select_skewed_keys_by_load, salted_join

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

WORDS_PER_PAGE = 512
ANCHORS_PER_BATCH = 4096
ROWS_PER_SALT_BUCKET = 256

WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
MULTI_SPACE_PATTERN = re.compile(rb"  +")
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
DOCUMENT_KEY = ["id", "content"]
PAGE_KEY = [*DOCUMENT_KEY, "page"]
SOURCE_PAGE_KEY = [f"source_{name}" for name in PAGE_KEY]


class WordBuffer:
    """Text normalized to one space after each word, so that any word range is a contiguous byte slice."""

    def __init__(self, text: bytes):
        self.text = MULTI_SPACE_PATTERN.sub(
            b" ", text.translate(WHITESPACE_TABLE) + b" "
        ).lstrip()
        self.starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.text, np.uint8) == ord(" ")) + 1]
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each word range ``[start, end)``, clipped to the text."""
        byte_offsets = (
            self.starts.take(indices, mode="clip").tolist()
            for indices in (starts, ends)
        )
        return map(self.text.__getitem__, map(slice, *byte_offsets))


@dataclass(frozen=True)
class Anchoring:
    """Anchor layout for matches of ``window`` words. Each anchor is contained in ``period`` consecutive windows."""

    window: int
    period: int

    @classmethod
    def of(cls, window: int) -> "Anchoring":
        """Choose the sparsest layout whose anchors span at least a third of the window, so chance matches are rare."""
        if window < 1:
            raise ValueError("A window holds at least one word.")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if 3 * (window - period + 1) >= window
            ),
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def positions(self, num_words: int) -> np.ndarray:
        """Return the start positions of a text's anchors. A text shorter than the window has none."""
        candidates = (
            np.add.outer(
                np.arange(0, num_words, self.period), DIFFERENCE_COVERS[self.period]
            )
            .ravel()
            .astype(np.int32)
        )
        return candidates[
            (candidates + self.anchor_words <= num_words) & (num_words >= self.window)
        ]

    def page_start(self, page: int | np.ndarray) -> int | np.ndarray:
        """Return a page's first word index. Pages overlap so that each includes every window around its anchors."""
        return np.maximum(page * WORDS_PER_PAGE - self.period + 1, 0)

    def page_end(self, page: np.ndarray) -> np.ndarray:
        return (page + 1) * WORDS_PER_PAGE + self.window - 1


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_column: str | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input, and repeats within a single document are kept. Each word is removed along with
    its trailing whitespace; the rest of the text is unchanged. ``report_column`` receives the removed
    spans as zero-based ``start`` (inclusive) and ``end`` (exclusive) word indices.

    All rows and other columns are preserved, and empty input returns no rows. Null and empty texts
    are unchanged. Texts are never truncated, and each needs a few times its size in memory. A null
    id is treated as the largest id. Rows with the same id, such as duplicate rows, are not
    deduplicated against each other.
    """
    anchoring = Anchoring.of(window)
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    key_columns = [doc_id.alias("id"), F.xxhash64(text_column).alias("content")]
    texts = docs.select(*key_columns, utf8_bytes(text_column).alias("text"))

    seeds = stored(_find_seed_matches(stored(_extract_anchors(texts, anchoring))))
    extended = stored(
        _extend_seed_matches(
            seeds, stored(_extract_pages(texts, seeds, anchoring)), anchoring
        )
    )
    duplicates = (
        extended.filter("digest IS NULL")
        .drop("digest")
        .union(_find_duplicate_branches(extended))
    )
    spans = stored(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.expr("sort_array(collect_set(struct(start, end))) AS spans")
        )
    )

    joined = docs.select(*key_columns, F.struct("*").alias("row")).join(
        spans.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    text = F.col("row")[text_column]
    deduplicated = joined.select(
        "row",
        _remove_spans(F.when(F.col("spans").isNotNull(), text), F.col("spans")).alias(
            "cut"
        ),
    )
    updated_columns = {text_column: F.coalesce("cut.text", text)}
    if report_column:
        updated_columns[report_column] = F.col("cut.spans")
    columns = {name: F.col("row")[name] for name in docs.columns} | updated_columns
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _extract_anchors(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return one row per anchor in each document, with its ``position`` and ``anchor`` hash."""

    def hash_anchors(doc_id: int, content_hash: int, text: bytes) -> Iterator[tuple]:
        words = WordBuffer(text)
        positions = anchoring.positions(len(words))
        for start in range(0, len(positions), ANCHORS_PER_BATCH):
            batch = positions[start : start + ANCHORS_PER_BATCH]
            hashes = map(
                xxhash.xxh3_64_intdigest,
                words.runs(batch, batch + anchoring.anchor_words),
            )
            yield doc_id, content_hash, batch, np.fromiter(
                hashes, np.uint64, len(batch)
            ).view(np.int64)

    anchor_batches = flat_map_rows(
        texts,
        hash_anchors,
        "id long, content long, position array<int>, anchor array<long>",
    )
    return anchor_batches.select(
        *DOCUMENT_KEY, F.inline(F.arrays_zip("position", "anchor"))
    )


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """Pair each shared anchor's position with its first occurrence (the source), grouped by page and source page."""
    occurrence = F.struct(*DOCUMENT_KEY, "position")
    aggregations = [
        F.min(occurrence).alias("source"),
        F.max("id").alias("last_id"),
        F.count("*").alias("holders"),
    ]
    shared_anchors = stored(
        anchors.groupBy("anchor").agg(*aggregations).filter("source.id < last_id")
    )
    aligned = _salted_join(anchors, shared_anchors, ["anchor"]).filter(
        occurrence != F.col("source")
    )
    page_seeds = aligned.selectExpr(
        *DOCUMENT_KEY,
        f"int(position div {WORDS_PER_PAGE}) AS page",
        "source.id AS source_id",
        "source.content AS source_content",
        f"int(source.position div {WORDS_PER_PAGE}) AS source_page",
        "array(position, source.position) AS seed",
    )
    return page_seeds.groupBy(*PAGE_KEY, *SOURCE_PAGE_KEY).agg(
        F.expr("flatten(sort_array(collect_list(seed))) AS seeds")
    )


def _salted_join(df: DataFrame, summaries: DataFrame, on: list[str]) -> DataFrame:
    """Join ``df`` to one summary row per key, salting skewed keys according to their ``holders`` count."""
    return salted_join(
        df,
        summaries,
        on,
        "*",
        select_skewed_keys_by_load(
            summaries, on, F.col("holders") / ROWS_PER_SALT_BUCKET
        ),
    )


def _extract_pages(
    texts: DataFrame, seeds: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Return the ``words`` of each page referenced by ``seeds``. ``holders`` counts the pages using it as a source."""

    def slice_pages(
        doc_id: int,
        content_hash: int,
        text: bytes,
        pages: list[int],
        ref_counts: list[int],
    ) -> Iterator[tuple]:
        page_texts = WordBuffer(text).runs(
            anchoring.page_start(np.array(pages)), anchoring.page_end(np.array(pages))
        )
        return (
            (doc_id, content_hash, *page) for page in zip(pages, ref_counts, page_texts)
        )

    page_refs = seeds.selectExpr(*PAGE_KEY, "0 AS holders").union(
        seeds.selectExpr(*SOURCE_PAGE_KEY, "1")
    )
    page_ref_counts = page_refs.groupBy(*PAGE_KEY).agg(
        F.sum("holders").alias("holders")
    )
    required_pages = page_ref_counts.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(struct(page, holders)) AS pages")
    )
    joined = texts.join(
        required_pages.hint("shuffle_hash"), DOCUMENT_KEY
    ).dropDuplicates(DOCUMENT_KEY)
    joined = joined.select(*DOCUMENT_KEY, "text", "pages.page", "pages.holders")
    return flat_map_rows(
        joined,
        slice_pages,
        "id long, content long, page int, holders long, words binary",
    )


def _extend_seed_matches(
    seeds: DataFrame, pages: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Extend seeds into word spans (``start``, ``end``) that duplicate an earlier source, and emit any branches.

    A branch is a window around a shared anchor that the match doesn't cover. Only branches have a ``digest``.
    """
    window = anchoring.window

    def extend_seeds(
        doc_id: int, content_hash: int, page: int, sources: list[dict], text: bytes
    ) -> Iterator[tuple]:
        words = text.split()
        offset = int(anchoring.page_start(page))
        duplicates = set()
        branches = set()
        for source in sources:
            source_words = source["words"].split()
            source_offset = int(anchoring.page_start(source["page"]))
            match_by_shift = {}
            for position, source_position in batched(source["seeds"], 2):
                index = position - offset
                source_index = source_position - source_offset
                start, end = match_by_shift.get(source_index - index, (0, 0))
                if index >= end:
                    start, end = match_by_shift[source_index - index] = extend(
                        words, source_words, index, source_index
                    )
                    if source["id"] < doc_id and end - start >= window:
                        duplicates.add((start, end))
                window_starts = range(
                    max(index - anchoring.period + 1, 0),
                    min(index, len(words) - window) + 1,
                )
                if window_starts[0] < start or window_starts[-1] + window > end:
                    branches.update(
                        i for i in window_starts if i < start or i + window > end
                    )
        for start, end in duplicates:
            branches.difference_update(range(start, end - window + 1))
            yield doc_id, content_hash, offset + start, offset + end, None
        for branch_start in sorted(branches):
            digest = xxhash.xxh3_128_digest(
                b" ".join(words[branch_start : branch_start + window])
            )
            yield doc_id, content_hash, offset + branch_start, offset + branch_start + window, digest

    joined = _salted_join(
        seeds,
        pages.filter("holders > 0").toDF(*SOURCE_PAGE_KEY, "holders", "words"),
        SOURCE_PAGE_KEY,
    )
    # The collected list is bounded: a page has at most one source per anchor.
    sources = F.expr(
        "collect_list(struct(source_id AS id, source_page AS page, words, seeds)) AS sources"
    )
    pages_with_sources = (
        joined.groupBy(*PAGE_KEY)
        .agg(sources)
        .join(pages.drop("holders").hint("shuffle_hash"), PAGE_KEY)
    )
    return flat_map_rows(
        pages_with_sources,
        extend_seeds,
        "id long, content long, start int, end int, digest binary",
    )


def extend(
    words: list[bytes], source_words: list[bytes], index: int, source_index: int
) -> tuple[int, int]:
    """Return the longest range of ``words`` around ``index`` that matches ``source_words`` around ``source_index``."""
    shift = source_index - index
    start = index
    end = index
    min_start = max(-shift, 0)
    max_end = min(len(words), len(source_words) - shift)
    while start > min_start and words[start - 1] == source_words[start - 1 + shift]:
        start -= 1
    while end < max_end and words[end] == source_words[end + shift]:
        end += 1
    return start, end


def _find_duplicate_branches(extended: DataFrame) -> DataFrame:
    """Return the branches whose digest also occurs in a document with a smaller id."""
    branches = extended.filter("digest IS NOT NULL")
    aggregations = [
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("holders"),
    ]
    shared_digests = stored(
        branches.groupBy("digest").agg(*aggregations).filter("first_id < last_id")
    )
    return (
        _salted_join(branches, shared_digests, ["digest"])
        .filter("id > first_id")
        .select(*DOCUMENT_KEY, "start", "end")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted word spans, returning the remaining ``text`` (null if there are no spans) and merged ``spans``."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})

    def remove_from_text(text: bytes, spans: list[dict]) -> tuple[str, list[dict]]:
        merged = spans[:1]
        for span in spans:
            if span["start"] > merged[-1]["end"]:
                merged.append(span)
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        is_space = np.frombuffer(
            b" " + text.translate(WHITESPACE_TABLE), np.uint8
        ) == ord(" ")
        word_offsets = np.append(
            np.flatnonzero(is_space[:-1] > is_space[1:]), len(text)
        )
        bounds = [
            0,
            *(word_offsets[index] for span in merged for index in span.values()),
            len(text),
        ]
        return (
            b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ).decode(errors="replace"),
            merged,
        )

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            remove_from_text(*row) if row[1] else (None, [])
            for row in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    return F.arrow_udf(
        remove_from_batch, f"struct<text: string, spans: {SPANS_SCHEMA}>"
    )(text.cast("binary"), spans)
