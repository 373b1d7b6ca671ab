"""Nearest neighbours by inner product, as a block matrix join.

Candidates are quantised and materialised once, and are not shuffled again. Queries are hash-partitioned
into stripes of bounded size, which are broadcast one at a time. Tiled int8 products approximate each
score within a proven quantisation error. Only pairs whose upper bound reaches a query's k-th best
lower bound are recomputed in double precision, so no true neighbour is missed. Each task accumulates
its results in one heap per query, and the per-task top-k lists are then merged with heaps as well.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import to_matrix, flatten_to_bytes
from matchframe.llm.frames import shuffles_released, stored
from matchframe.session import new_scratch_folder, get_task_count

TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
QUANTISED_SCHEMA = "codes binary, steps double, lengths double, errors double"
CELLS_PER_TILE = 1 << 20
QUERIES_PER_BATCH = 4096

# Tolerance for floating-point rounding in the bounds, relative to a vector's norm.
ROUNDING_TOLERANCE = 1e-9

# Min-heap of (score, negated id) pairs, with the worst candidate at the root.
Heap = list[tuple[float, int]]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    values_per_stripe: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id, rank, <id_column>, score``.

    Ranks start at 1 and ties go to the smaller id. A query skips the candidate with its own id and is
    compared only with vectors of the same dimension; if there are fewer than ``k``, all are returned.
    Rows are dropped if their integer id is null, or if their vector is null, empty or zero or contains
    a null or non-finite value. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.

    A stripe holds either a single query or at most ``values_per_stripe`` values, counting the query vectors
    and their neighbours' ids and scores. This bounds the size of each broadcast and of each task's heaps.
    """
    spark = queries.sparkSession
    num_tasks = get_task_count(queries.sparkSession)
    candidates_df = _repartition_valid_vectors(
        candidates, id_column, vector_column, num_tasks
    )
    candidates_df = stored(
        candidates_df.withColumn(
            "quantised", F.arrow_udf(_quantise, QUANTISED_SCHEMA)("vector")
        )
    ).coalesce(num_tasks)
    queries_df = stored(
        _repartition_valid_vectors(queries, id_column, vector_column, num_tasks)
    )
    if queries_df.isEmpty():
        return spark.createDataFrame(
            [], f"query_id long, rank int, `{id_column}` long, score double"
        )

    scratch_dir = new_scratch_folder(spark, "neighbours")
    for stripe_id, stripe_df in enumerate(
        _split_into_stripes(queries_df, k, values_per_stripe)
    ):
        broadcast_stripe = spark.sparkContext.broadcast(
            stripe_df.toArrow().combine_chunks()
        )
        with shuffles_released(spark):
            _merged(
                _search_partitions(candidates_df, broadcast_stripe, k), k
            ).write.parquet(f"{scratch_dir}/stripe={stripe_id}")
        broadcast_stripe.destroy()
    ranked_df = (
        spark.read.schema(TOP_K_SCHEMA)
        .parquet(scratch_dir)
        .select("query_id", F.posexplode(F.arrays_zip("ids", "scores")))
    )
    return ranked_df.select("query_id", F.col("pos") + 1, "col.*").toDF(
        "query_id", "rank", id_column, "score"
    )


def _repartition_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, num_tasks: int
) -> DataFrame:
    """Filter to valid vectors and deduplicate by id. Partitioning by id also spreads identical vectors across tasks."""
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_valid = "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    return (
        vectors_df.filter(is_valid)
        .repartition(num_tasks, "id")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _split_into_stripes(
    queries_df: DataFrame, k: int, max_values: int
) -> Iterator[DataFrame]:
    """Hash-partition the queries by id, increasing the stripe count until every stripe is within the size limit."""
    total_values = F.sum(F.size("vector") + 2 * k).alias("values")
    num_stripes = math.ceil(queries_df.select(total_values).first()[0] / max_values)
    if num_stripes == 1:
        yield queries_df
        return
    while True:
        striped_df = queries_df.withColumn(
            "stripe", F.pmod(F.xxhash64("id"), F.lit(num_stripes))
        )
        sizes_df = stored(
            striped_df.groupBy("stripe").agg(
                total_values, F.count("*").alias("queries")
            )
        )
        if sizes_df.filter(f"values > {max_values} AND queries > 1").isEmpty():
            break
        num_stripes = math.ceil(1.25 * num_stripes)
    sorted_df = stored(striped_df.orderBy("stripe"))
    for (stripe_id,) in sizes_df.select("stripe").collect():
        yield sorted_df.filter(f"stripe = {stripe_id}").drop("stripe")


def _search_partitions(
    candidates_df: DataFrame, broadcast_stripe: Broadcast, k: int
) -> DataFrame:
    """Return the top ``k`` candidates in each partition for every query in the stripe."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {
            dim: TopKSearch(*_unpack_vectors(rows, dim), k)
            for dim, rows in _group_by_dimension(broadcast_stripe.value.to_batches()[0])
        }
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            if dim in searches:
                codes, *metadata = rows["quantised"].flatten()
                quantised = Quantised(
                    flatten_to_bytes(codes)[0].view(np.int8).reshape(-1, dim),
                    *map(np.asarray, metadata),
                )
                searches[dim].meet(*_unpack_vectors(rows, dim), quantised)
        for search in searches.values():
            yield from _heaps_to_batches(zip(search.ids.tolist(), search.heaps))

    return candidates_df.mapInArrow(search_partition, TOP_K_SCHEMA)


def _merged(partial_top_k_df: DataFrame, k: int) -> DataFrame:
    def merge_top_k(query_rows: Iterable[tuple]) -> Heap:
        heap = []
        for _, ids, scores in query_rows:
            _merge_into_heap(heap, ids, scores, k)
        return heap

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return _heaps_to_batches(
            (query_id, merge_top_k(query_rows))
            for query_id, query_rows in groupby(rows, itemgetter(0))
        )

    return (
        partial_top_k_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, TOP_K_SCHEMA)
    )


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = pc.list_value_length(batch["vector"])
    return ((dim.as_py(), batch.filter(pc.equal(dims, dim))) for dim in dims.unique())


def _unpack_vectors(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return batch["id"].to_numpy(), to_matrix(batch["vector"], dim).astype(np.float64)


def _quantise(vectors: pa.Array) -> pa.Array:
    indices, chunks = [], []
    for dim, rows in _group_by_dimension(
        pa.record_batch({"id": np.arange(len(vectors)), "vector": vectors})
    ):
        group_indices, matrix = _unpack_vectors(rows, dim)
        codes, *metadata = Quantised.of(matrix)
        indices.append(group_indices)
        chunks.append(
            pa.StructArray.from_arrays(
                [[row.tobytes() for row in codes], *metadata], Quantised._fields
            )
        )
    return pa.concat_arrays(chunks).take(np.argsort(np.concatenate(indices)))


class Quantised(NamedTuple):
    """Vectors approximated as int8 ``codes`` times the scale factors ``steps``.

    ``lengths`` and ``errors`` are the norms of the codes and of the quantisation errors, in units of ``steps``.
    """

    codes: np.ndarray
    steps: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + ROUNDING_TOLERANCE * norms
        return cls(codes.astype(np.int8), max_abs / 127, norms, errors)

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all pairwise inner products, using the Cauchy-Schwarz inequality."""
        # Compute the integer products with floating-point matrix routines, in a dtype that represents them exactly.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        max_error = np.column_stack(
            [self.errors, self.lengths + self.errors]
        ) @ np.stack([other.lengths, other.errors])
        scales = np.outer(self.steps, other.steps)
        return (products - max_error) * scales, (products + max_error) * scales


class TopKSearch:
    """Tracks the top ``k`` candidates seen so far for queries of one dimension, using one heap per query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids = ids
        self.vectors = vectors
        self.quantised = Quantised.of(vectors)
        self.k = k
        self.heaps: list[Heap] = [[] for _ in ids]
        self.worst_kept = np.full(len(ids), -np.inf)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, quantised: Quantised) -> None:
        """Score a block of candidates against all queries, tile by tile, and update the heaps."""
        tile_height = max(CELLS_PER_TILE // len(ids), 1)
        kth_index = max(len(ids) - self.k, 0)
        for tile_start in range(0, len(self.ids), tile_height):
            tile = slice(tile_start, tile_start + tile_height)
            lower, upper = Quantised(
                *(field[tile] for field in self.quantised)
            ).product_bounds(quantised)
            not_self = self.ids[tile, None] != ids
            threshold = self.worst_kept[tile]
            if len(ids) >= self.k:
                threshold = np.maximum(
                    threshold,
                    np.partition(np.where(not_self, lower, -np.inf), kth_index, axis=1)[
                        :, kth_index
                    ],
                )
            rows, columns = np.nonzero(not_self & (upper >= threshold[:, None]))

            # Sum in component order so that a pair gets the same score in any block.
            scores = np.zeros(len(rows))
            for query_component, candidate_component in zip(
                self.vectors[tile].T, vectors.T
            ):
                scores += query_component[rows] * candidate_component[columns]

            order = np.lexsort((ids[columns], -scores, rows))
            query_rows, starts, counts = np.unique(
                rows, return_index=True, return_counts=True
            )
            for row, start, count in zip(
                query_rows + tile_start, starts, np.minimum(counts, self.k)
            ):
                top_indices = order[start : start + count]
                heap = self.heaps[row]
                _merge_into_heap(
                    heap,
                    ids[columns[top_indices]].tolist(),
                    scores[top_indices].tolist(),
                    self.k,
                )
                if len(heap) == self.k:
                    self.worst_kept[row] = heap[0][0]


def _merge_into_heap(heap: Heap, ids: list[int], scores: list[float], k: int) -> None:
    """Merge candidates, sorted best first, into a top-``k`` heap. Stop at the first one that does not qualify."""
    for candidate_id, score in zip(ids, scores):
        if len(heap) < k:
            heapq.heappush(heap, (score, -candidate_id))
        elif (score, -candidate_id) > heap[0]:
            heapq.heapreplace(heap, (score, -candidate_id))
        else:
            break


def _heaps_to_batches(heaps: Iterable[tuple[int, Heap]]) -> Iterator[pa.RecordBatch]:
    """Convert the queries' non-empty heaps to record batches of id and score lists, sorted best first."""
    sorted_heaps = (
        (query_id, sorted(heap, reverse=True)) for query_id, heap in heaps if heap
    )
    rows = (
        (
            query_id,
            [-negated_id for _, negated_id in top_k],
            [score for score, _ in top_k],
        )
        for query_id, top_k in sorted_heaps
    )
    for chunk in batched(rows, QUERIES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=TOP_K_ARROW_SCHEMA
        )
