from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, xxhash64

from snaptrain.llm import hamming
from snaptrain.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_text,
    table,
    with_extra_columns,
)
from tests.rows import values


def _reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def _generate_fingerprint_clusters(rng, max_distance):
    """Generate pairs at or just over `max_distance`, a dense cluster, and one with equal low 32 bits."""

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = [
        *centres,
        *(flip_bits(c, max_distance + n % 2) for n, c in enumerate(centres)),
    ]
    fingerprints += [
        flip_bits(centres[0], rng.randint(1, 6), range(22, 42)) for _ in range(150)
    ]
    fingerprints += [
        flip_bits(centres[1], rng.randint(1, 8), range(32, 64)) for _ in range(150)
    ]
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize(
    ("max_distance", "block_size"),
    [
        (4, 512),
        (4, 16),
        (4, 2),
        (0, 512),
        (0, 2),
        (1, 8),
        (2, 8),
        (3, 512),
        (3, 1),
        (6, 64),
    ],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, block_size
):
    nodes = _generate_fingerprint_clusters(Random(max_distance), max_distance)
    fingerprints_df = table(spark, "fingerprint bigint", list(zip(nodes)))

    edges = values(
        hamming.find_spanning_edges(fingerprints_df, max_distance, block_size)
    )
    similar_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if _hamming_distance(*pair) <= max_distance
    ]
    assert _reference_connected_components(
        nodes, edges
    ) == _reference_connected_components(nodes, similar_pairs)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    bucket_df = spark.range(600).select(
        xxhash64("id").alias("fingerprint"), lit(7).alias("half")
    )

    tile_counts_df = (
        hamming._assign_tiles(bucket_df, max_distance=4, block_size=50)
        .groupBy("tile")
        .count()
    )
    assert tile_counts_df.agg(F.max("count")).first()[0] < 150


def test_tile_assignments_scale_linearly_with_dense_bucket_size(spark):
    for size in (200, 800):
        bucket_df = spark.range(size).selectExpr(
            "xxhash64(id) AS fingerprint", "7 AS half"
        )

        assignments_df = hamming._assign_tiles(bucket_df, max_distance=4, block_size=2)
        assert assignments_df.count() == size * (1 + 64 + 64 * 63 // 2)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "a a a a a a",
        generate_text(rng, 150_000),
    ]
    for _ in range(15):
        words = generate_text(rng, 400).split()
        for _ in range(6):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(400)] = "edited"
    rng.shuffle(texts)

    rows = collect_sorted(group_near_duplicates(create_documents_df(spark, texts)))
    fingerprints = list(map(_reference_fingerprint, texts))
    ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if _hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == _reference_connected_components(ids, similar_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "another text with the same id"),
    ]
    rows += [
        (None, "no ids at all"),
        (None, "NO IDS at all"),
        (None, "one id"),
        (9, "one id"),
    ]
    rows += [(5, None), (4, " "), (6, "")]
    extra_columns = ["fingerprint", "component_id", "identity", "row", "_found"]
    docs_df = with_extra_columns(
        table(spark, "doc_id bigint, text string", rows), *extra_columns
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    expected = [rows[2], rows[0], (4, " "), (9, "one id"), (None, "no ids at all")]
    assert values(deduplicated_df.withColumn("text", lower("text"))) == [
        (*row, *extra_columns) for row in expected
    ]
    assert values(group_near_duplicates(docs_df), "component_id") == [
        1,
        1,
        1,
        4,
        4,
        4,
        9,
        9,
        None,
        None,
    ]
    assert values(drop_near_duplicates(docs_df.limit(0))) == []
