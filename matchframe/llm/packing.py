"""Pack tokenised documents into as few fixed-length training sequences as possible.

A full-length piece becomes its own sequence. The rest are hash-partitioned evenly into shards, each a
representative sample of all lengths, and every shard is packed independently by bin completion. Sharding
costs less than one partially filled sequence per shard of several thousand sequences.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import lengths_to_offsets
from matchframe.llm.bin_completion import BinCompletion
from matchframe.llm.frames import stored
from matchframe.session import get_task_count

PLACEMENT_COLUMNS = ("sequence_id", "offset")
MIN_SEARCH_STEPS = 50_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    length_column: str = "length",
    pieces_per_shard: int = 20_000,
    steps_per_piece: int = 10,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    A sequence's pieces are contiguous from offset 0 and total at most ``capacity`` tokens. ``steps_per_piece``
    sets the search budget; at any budget, each shard is packed at least as well as by best-fit decreasing.
    Duplicate rows are packed separately. A piece whose length is null, below 1 or above the capacity
    is kept in the result with a null ``sequence_id`` and ``offset``.
    """
    length = F.col(length_column).cast("long").alias("length")
    piece_id = F.monotonically_increasing_id().alias("number")
    indexed_df = stored(pieces.select(F.struct("*").alias("piece"), length, piece_id))
    is_partial = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    partial_df = indexed_df.filter(is_partial)
    num_shards = max(math.ceil(partial_df.count() / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("number", "ascending")])
        max_steps = max(steps_per_piece * len(shard), MIN_SEARCH_STEPS)
        bins = BinCompletion(shard["length"].to_pylist(), capacity, max_steps).solve()
        lengths = np.concatenate(bins)
        counts = [len(contents) for contents in bins]
        piece_ids = np.empty(len(shard), np.int64)
        piece_ids[np.argsort(lengths, kind="stable")] = shard["number"]
        # Use the first piece's id as the sequence id, so that it is unique across shards.
        first_indices = np.repeat(lengths_to_offsets(counts)[:-1], counts)
        offsets = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "number": piece_ids,
                "sequence_id": piece_ids[first_indices],
                "offset": offsets - offsets[first_indices],
            }
        )

    sharded_df = partial_df.selectExpr(
        "number", "length", f"pmod(xxhash64(number), {num_shards}) AS shard"
    )
    grouped = sharded_df.repartition(
        get_task_count(pieces.sparkSession), "shard"
    ).groupBy("shard")
    packed_df = partial_df.join(
        grouped.applyInArrow(pack_shard, "number long, sequence_id long, offset long"),
        "number",
    )
    full_or_invalid_df = indexed_df.filter(~is_partial).selectExpr(
        "*",
        f"if(length = {capacity}, number, NULL) AS sequence_id",
        f"if(length = {capacity}, 0L, NULL) AS offset",
    )
    input_columns = (
        F.col("piece")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in PLACEMENT_COLUMNS
    )
    return packed_df.unionByName(full_or_invalid_df).select(
        *input_columns, *PLACEMENT_COLUMNS
    )


def assemble_sequences(packed_df: DataFrame, ids_column: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(ids_column).alias("ids")))
    ).alias("pieces")
    sequences_df = (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences_df.selectExpr(
        "sequence_id", "flatten(pieces.ids) AS ids", "pieces.offset AS offsets"
    )
