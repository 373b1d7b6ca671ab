"""Near-duplicate document clustering using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are split into more blocks than the maximum Hamming distance, so two near duplicates
match exactly on some combination of blocks (Manku, Jain and Das Sarma, 2007). Each combination and
its bit values define a shard with its own tree, and a fingerprint probes only the trees of its own
shards. Shards are hashed into buckets (the ``grove`` column) of bounded size; a bucket skewed by
many near duplicates is split into several partitions (the ``part`` column).
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import to_list_array
from matchframe.llm.bk_trees import Forest
from matchframe.llm.components import connected_components, union_find
from matchframe.llm.frames import document_key, stored
from matchframe.operators.skew import salted_join
from matchframe.session import get_task_count

SEED = 42
NODES_PER_PART = 4096
BYTES_PER_NODE = 32
SHINGLES_AT_ONCE = 60_000

# The block count is increased until the expected number of random fingerprints per shard is at most this.
NODES_PER_SHARD = 1024
MAX_SHARDS_PER_FINGERPRINT = 64


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0.
    """

    def fingerprint_text(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_AT_ONCE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint_text(value.as_py() or b"")
            for value in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return F.arrow_udf(fingerprint_batch, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with null or duplicate ids are grouped by their
    own texts, and a group with only null ids has a null ``component_id``. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    members = _fingerprint_documents(docs, shingle_words, id_column, text_column)
    components = _cluster_fingerprints(members, max_distance)
    representatives = components.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    representative_lookup = salted_join(
        components.drop("document"), representatives, ["component"], "fingerprint"
    )
    labelled = salted_join(members, representative_lookup, ["fingerprint"], "document")
    return labelled.select("document.id", "fingerprint", "leader.id").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``: the one with the smallest id."""
    components = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words, id_column, text_column),
        max_distance,
    )
    representatives = components.groupBy("component").agg(
        F.min("document").alias("document")
    )
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("document"),
        F.struct("*").alias("row"),
    )
    return (
        keyed_docs.join(representatives, "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return stored(
        docs.select(document_key(id_column, text_column).alias("document"), fingerprint)
    )


def _cluster_fingerprints(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``document`` key and its connected ``component``."""
    fingerprints = stored(
        members.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    labels = connected_components(find_spanning_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "component"
    )
    labelled = fingerprints.join(labels, "fingerprint", "left")
    return stored(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` bits are equal under at least one."""
    if not 0 <= radius < 64:
        raise ValueError("The bit distance must lie between 0 and 63.")
    for num_blocks in count(radius + 1):
        fits_in_shards = num_fingerprints <= NODES_PER_SHARD * 2 ** (
            64 * (num_blocks - radius) / num_blocks
        )
        if (
            fits_in_shards
            or math.comb(num_blocks + 1, radius) > MAX_SHARDS_PER_FINGERPRINT
        ):
            block_masks = [
                sum(1 << bit for bit in range(block, 64, num_blocks))
                for block in range(num_blocks)
            ]
            return [
                sum(combination)
                for combination in combinations(block_masks, num_blocks - radius)
            ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all pairs within ``radius``.

    The input holds distinct ``fingerprint`` values. The BK-trees are broadcast if they fit in
    ``broadcast_bytes``. Otherwise, a sort-merge join shuffles each tree to only the tasks that probe
    it. Both join strategies produce the same trees and edges.
    """
    num_fingerprints = fingerprints.count()
    masks = (
        np.array(shard_masks(num_fingerprints, radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    shards = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    num_nodes = num_fingerprints * len(masks)
    forests = stored(
        _build_bk_forests(
            fingerprints.select("fingerprint", F.explode(shards).alias("shard")),
            num_nodes,
        )
    )

    probes = forests.selectExpr(
        "grove",
        "explode(sequence(0L, part)) AS part",
        "shards AS probe_shards",
        "fingerprints AS probes",
    ).repartition(get_task_count(fingerprints.sparkSession), "grove", "part")
    trees = (
        F.broadcast(forests)
        if num_nodes * BYTES_PER_NODE <= broadcast_bytes
        else forests.hint("merge")
    )

    def search_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                probe_shards, probes, *forest = (cell.values.to_numpy() for cell in row)
                forest = Forest(*forest)
                yield _reduce_to_spanning_edges(
                    np.union1d(probes, forest.fingerprints),
                    forest.within(probe_shards, probes, radius),
                )

    joined = probes.join(trees, ["grove", "part"]).select(
        "probe_shards", "probes", *Forest._fields
    )
    return joined.mapInArrow(search_forests, "node long, neighbour long")


def _build_bk_forests(entries: DataFrame, num_nodes: int) -> DataFrame:
    """Build one BK-tree forest per ``grove`` and ``part``, each returned as a row of array columns."""
    bucketed = entries.withColumn(
        "grove", F.pmod("shard", F.lit(2 * num_nodes // NODES_PER_PART + 1))
    )
    partition_counts = bucketed.groupBy("grove").agg(
        F.expr(f"ceil(count(*) / {NODES_PER_PART}) AS parts")
    )
    grouped = salted_join(bucketed, partition_counts, ["grove"], "fingerprint").groupBy(
        "grove", F.expr("pmod(xxhash64(fingerprint), parts) AS part")
    )

    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, members in enumerate(batch["members"]):
                forest = Forest.plant(
                    *(field.to_numpy() for field in members.values.flatten())
                )
                arrays = [
                    to_list_array(array, np.array([0, len(array)])) for array in forest
                ]
                yield pa.record_batch(
                    [*batch.slice(row_index, 1).columns[:2], *arrays],
                    ["grove", "part", *Forest._fields],
                )

    schema = "grove long, part long, " + ", ".join(
        f"{name} array<long>" for name in Forest._fields
    )
    return grouped.agg(
        F.collect_list(F.struct("shard", "fingerprint")).alias("members")
    ).mapInArrow(build_forests, schema)


def _reduce_to_spanning_edges(
    values: np.ndarray, matches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Reduce matches among sorted ``values`` to at most one edge per value, pointing to its component's minimum."""
    roots = union_find(
        len(values), (np.searchsorted(values, match) for match in matches)
    )
    is_non_root = values[roots] != values
    return pa.record_batch(
        [values[is_non_root], values[roots][is_non_root]], ["node", "neighbour"]
    )
