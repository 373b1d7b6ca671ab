"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks that are pre-tokenised in parallel. A chunk may start in the
middle of a pre-token, but once it shares a boundary with the previous chunk, all later boundaries match.
That boundary is the split point (the ``seam`` column). Each chunk encodes the pre-tokens between its
split points, and the results are concatenated.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.llm.arrays import (
    CachedWordEncoder,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
)
from matchframe.llm.frames import document_key, stored
from matchframe.llm.vocabulary import Vocabulary
from matchframe.session import get_task_count

# Truncation can change a chunk's last pre-tokens, so its last boundaries can't be used as split points.
UNSTABLE_BOUNDARY_COUNT = 3
BYTES_AT_ONCE = 2 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return one row per input row, with its id and the token ``ids`` of its full text, without special tokens.

    The token ids don't depend on the chunking. Texts that fit in one chunk are never shuffled. If a
    text's chunks fail to resynchronise because a pre-token spans an overlap, it falls back to being
    encoded as a single chunk. Null text is treated as empty, and rows with null or duplicate ids are
    encoded normally. Other columns are ignored, and empty input produces no rows.

    ``round_trip`` adds a ``decoded`` column with the decoded bytes, without a second Python worker per task.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    text = F.coalesce(text_column, F.lit("")).alias("text")
    texts = docs.select(document_key(id_column, text_column).alias("document"), text)
    is_long = (F.octet_length("text") > chunk_chars + overlap) & (
        F.length("text") > chunk_chars + overlap
    )

    chunks = _chunks(texts.filter(is_long), chunk_chars, overlap)
    chunks = stored(
        chunks.withColumn("bounds", _pretoken_boundaries("text", vocabulary.pattern))
    )
    split_points = stored(_find_chunk_split_points(chunks, chunk_chars, overlap))
    trimmed_bounds = F.expr(
        "filter(bounds, bound -> bound >= seam AND (next_seam IS NULL OR bound <= next_seam))"
    )
    aligned_chunks = chunks.join(split_points.filter("stitched"), ["document", "chunk"])
    encoded_chunks = aligned_chunks.select(
        "document",
        "copies",
        "chunk",
        _encode_between_boundaries("text", trimmed_bounds, vocabulary).alias("ids"),
    )
    encoded_docs = encoded_chunks.groupBy("document", "copies").agg(
        F.expr("flatten(sort_array(collect_list(struct(chunk, ids))).ids) AS ids")
    )
    multi_chunk = encoded_docs.selectExpr(
        "document.id", "ids", "explode(sequence(1, copies)) AS copy"
    ).drop("copy")
    if round_trip:
        multi_chunk = multi_chunk.withColumn("decoded", decode("ids", vocabulary))

    unaligned = texts.filter(is_long).join(
        split_points.filter("NOT stitched AND chunk = 0"), "document", "left_semi"
    )
    single_chunk = texts.filter(~is_long).union(unaligned).select("document.id", "text")
    return (
        _encode_single_chunks(single_chunk, vocabulary, round_trip)
        .union(multi_chunk)
        .withColumnRenamed("id", id_column)
    )


def _chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks and repartition them across all tasks.

    Chunks of duplicate rows are deduplicated, with the row count recorded in ``copies``.
    """

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        rows = [
            [
                text[start : start + chunk_chars + overlap]
                for start in range(0, len(text) - overlap, chunk_chars)
            ]
            for text in batch.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.string()))

    chunks = texts.select(
        "document",
        F.posexplode(F.arrow_udf(split_into_chunks, "array<string>")("text")).alias(
            "chunk", "text"
        ),
    )
    partitioned = chunks.repartition(
        get_task_count(texts.sparkSession), "document", "chunk"
    )
    return partitioned.groupBy("document", "chunk").agg(
        F.any_value("text").alias("text"), F.count("*").alias("copies")
    )


def _pretoken_boundaries(text: str, pattern: str) -> Column:
    """Return the start offsets of a chunk's pre-tokens, followed by the chunk length."""

    def find_boundaries(batch: pa.Array) -> pa.Array:
        split = regex.compile(pattern).findall
        bounds = [
            lengths_to_offsets(list(map(len, split(chunk.as_py())))).astype(np.int32)
            for chunk in batch
        ]
        return pa.array(bounds, pa.list_(pa.int32()))

    return F.arrow_udf(find_boundaries, "array<int>")(text)


def _find_chunk_split_points(
    chunks: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return each chunk's split points, ``seam`` and ``next_seam``, as offsets relative to the chunk.

    ``stitched`` is true if a split point was found for every chunk of the document.
    """
    stable_bounds = (
        f"slice(bounds, 1, greatest(size(bounds) - {UNSTABLE_BOUNDARY_COUNT}, 0))"
    )
    overlaps = chunks.selectExpr(
        "document",
        "chunk",
        f"filter(bounds, bound -> bound <= {overlap}) AS head",
        f"transform(filter({stable_bounds}, bound -> bound >= {chunk_chars}), bound -> bound - {chunk_chars}) AS tail",
    )
    chunk_window = Window.partitionBy("document").orderBy("chunk")
    first_shared_bound = F.array_min(
        F.array_intersect("head", F.lag("tail").over(chunk_window))
    )
    split_points = overlaps.select(
        "document",
        "chunk",
        F.when(F.col("chunk") == 0, 0).otherwise(first_shared_bound).alias("seam"),
    )
    return split_points.withColumns(
        {
            "next_seam": F.lead("seam").over(chunk_window) + chunk_chars,
            "stitched": F.every(F.col("seam").isNotNull()).over(
                Window.partitionBy("document")
            ),
        }
    )


def _encode_pretokens(
    rows: Iterable[list[str]], encoder: CachedWordEncoder
) -> pa.ListArray:
    pretokens = [pa.array(row, pa.large_string()) for row in rows]
    return to_list_array(
        *encoder(
            pa.concat_arrays(pretokens).cast(pa.large_binary()),
            lengths_to_offsets(list(map(len, pretokens))),
        )
    )


def _encode_between_boundaries(
    text: str, bounds: Column, vocabulary: Vocabulary
) -> Column:
    def split_chunk(chunk: pa.StringScalar, chunk_bounds: pa.ListScalar) -> list[str]:
        chunk_text = chunk.as_py()
        return [
            chunk_text[start:end]
            for start, end in pairwise(chunk_bounds.values.to_numpy().tolist())
        ]

    def encode_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = CachedWordEncoder(vocabulary.merge)
        for chunks, batch_bounds in batches:
            sub_batches = (
                map(split_chunk, chunks[span], batch_bounds[span])
                for span in iter_batch_slices(chunks, BYTES_AT_ONCE)
            )
            yield pa.concat_arrays(
                [_encode_pretokens(rows, encoder) for rows in sub_batches]
            )

    return F.arrow_udf(encode_chunks, "array<int>")(text, bounds)


def _encode_single_chunks(
    texts: DataFrame, vocabulary: Vocabulary, round_trip: bool
) -> DataFrame:
    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(vocabulary.pattern).findall
        encoder = CachedWordEncoder(vocabulary.merge)
        for sub_batch in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], BYTES_AT_ONCE)
        ):
            ids = _encode_pretokens(
                (
                    split(text, concurrent=False)
                    for text in sub_batch["text"].to_pylist()
                ),
                encoder,
            )
            encoded = pa.record_batch([sub_batch["id"], ids], ["id", "ids"])
            yield (
                encoded.append_column("decoded", vocabulary.concatenate(ids))
                if round_trip
                else encoded
            )

    schema = f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>"
    return texts.mapInArrow(
        encode_chunks, f"{schema}, decoded binary" if round_trip else schema
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated raw bytes. Return null if ``ids`` is null or contains an unknown id."""

    def decode_batch(rows: pa.Array) -> pa.Array:
        return vocabulary.concatenate(rows)

    return F.arrow_udf(decode_batch, "binary")(ids)
