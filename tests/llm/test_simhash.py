import random
import re
import string

import numpy as np
import pytest
import xxhash

from matchframe.llm import bk_trees, components, simhash
from matchframe.llm.bk_trees import Forest
from matchframe.llm.queries import simhash_groups
from matchframe.operators import skew
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def find_connected_groups(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


def close_groups(values, radius: int = 3) -> dict[int, frozenset]:
    return find_connected_groups(
        values,
        (
            (left, right)
            for left in values
            for right in values
            if within_hamming_distance(left, right, radius)
        ),
    )


def reference_simhash_clusters(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    groups = close_groups({value for _, value in fingerprints})
    members = {
        value: [
            i for i, other in fingerprints if other in groups[value] and i is not None
        ]
        for value in groups
    }
    return [
        (doc_id, value, min(members[value], default=None))
        for doc_id, value in fingerprints
    ]


def random_walk_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints that form chains and dense clusters, mostly by flipping bits of earlier ones."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        base = rng.choice(
            [values[-1], values[0], rng.choice(values), rng.getrandbits(64)]
        )
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(list(set(values)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_finds_exactly_the_same_shard_fingerprints_within_radius(radius):
    values = np.array(random_walk_fingerprints(500))
    indexed, probes = values[:400], values[300:]
    batches = Forest.plant(indexed % 3, indexed).within(probes % 4, probes, radius)
    pairs = (
        (probe, value)
        for probe in probes.tolist()
        for value in indexed.tolist()
        if probe % 4 == value % 3
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        p for p in pairs if within_hamming_distance(*p, radius)
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    forest = Forest.plant(values * 0, values)
    hamming = bk_trees.hamming
    visits = []
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: visits.append(len(left)) or hamming(left, right),
    )
    list(forest.within(values[:50] * 0, values[:50], 3))
    assert sum(visits) < 0.25 * 50 * 4000


@pytest.mark.parametrize("corpus_size", [10, 10**9, 10**11])
def test_near_duplicates_share_a_bounded_shard_at_any_corpus_size(corpus_size):
    masks = simhash.shard_masks(corpus_size, 3)
    rng = random.Random(0)
    differences = (
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(3000)
    )
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert (
        corpus_size / 2 ** min(mask.bit_count() for mask in masks)
        <= simhash.NODES_PER_SHARD
    )


@pytest.mark.parametrize(("radius", "broadcast_bytes"), [(3, 1 << 20), (3, 0), (5, 0)])
def test_spanning_edges_give_same_components_as_all_pairs(
    spark, many_partitions, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr(simhash, "NODES_PER_PART", 32)
    values = random_walk_fingerprints(600)
    edges = collect_tuples(
        simhash.find_spanning_edges(
            make_df(spark, "fingerprint long", zip(values)), radius, broadcast_bytes
        )
    )
    assert find_connected_groups(values, edges) == close_groups(values, radius)


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    chain = [(node, node + 1) for node in range(250) if node != 99]
    star = [(-(2**63), -node) for node in range(1, 80)]
    edges = [*chain, *star, *star, (500, 500)]
    labels = collect_tuples(
        components.connected_components(
            make_df(spark, "node long, neighbour long", edges)
        )
    )
    nodes = {node for edge in chain + star for node in edge}
    assert (
        len(labels) == len(nodes) and len({component for _, component in labels}) == 3
    )
    assert find_connected_groups(nodes, labels) == find_connected_groups(
        nodes, chain + star
    )


def test_simhash_groups_match_reference(spark, small_tables, documents):
    expected = reference_simhash_clusters(
        [(doc["doc_id"], doc["text"]) for doc in documents]
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert_same_rows(
        simhash_groups(spark, small_tables),
        [(i, f"{value:016x}", group_id) for i, value, group_id in expected],
    )


def test_edge_case_rows_are_grouped_by_text(odd_docs, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 1)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 1000)
    actual = [
        (i, value % 2**64, group_id)
        for i, value, group_id in collect_tuples(
            simhash.find_near_duplicate_groups(odd_docs)
        )
    ]
    assert_same_rows(actual, reference_simhash_clusters(EDGE_CASE_DOCUMENTS))


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (-2, -1, 2**63 - 1)},
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).count() == 0
