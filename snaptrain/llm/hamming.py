"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Two fingerprints within distance 4 differ by at most 2 bits in the low half or at most 1 bit in the
high half; similar bounds hold for other distances. Each half is indexed under every value in its
Hamming ball, so two nearby halves share a bucket midway between them, where the full distance is
verified. With 32-bit halves, random collisions stay rare even among billions of fingerprints. See
Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from snaptrain.operators.keyed import get_shuffle_partitions
from snaptrain.sources.scratch import materialize_with_counts

MAX_DISTANCE = 9

_BITS = 64
_HALF = 32


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return edges (`first`, `second`) that span each cluster of similar fingerprints.

    The edges have the same connected components as the graph of all pairs within `max_distance`.
    `fingerprints` must be unique on its `fingerprint` column and is scanned twice.

    Each bucket yields fewer edges than it has members. A skewed bucket is hashed into blocks of
    about `block_size`, and each pair of blocks forms a tile, so no task holds the whole bucket and
    no link is missed. If the tiles would outnumber the values in a Hamming ball around the full
    fingerprint, the members are grouped by those values instead. This bounds the number of rows
    per fingerprint regardless of skew.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}.")
    # Set bit 32 on the high half to keep the two halves in separate key spaces.
    low = col("fingerprint").bitwiseAND(2**_HALF - 1)
    high = shiftrightunsigned("fingerprint", _HALF) + 2**_HALF
    halves = fingerprints.select("fingerprint", explode(array(low, high)).alias("half"))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, members in _rebatch_by_tile(batches):
            roots = _link_within_tiles(tiles, members.view(np.uint64), max_distance)
            non_roots = np.flatnonzero(members[roots] != members)
            if len(non_roots):
                yield pa.record_batch(
                    {"first": members[roots[non_roots]], "second": members[non_roots]}
                )

    return (
        _assign_tiles(halves, max_distance, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(find_partition_edges, "first bigint, second bigint")
        .distinct()
    )


def _build_flip_masks(max_distance: int) -> list[int]:
    """Return the XOR masks that enumerate the largest Hamming ball needed around a half."""
    radius = (max_distance // 2 + 1) // 2
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(_HALF), size)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _assign_buckets(halves: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row into one row per `bucket` in the Hamming ball around its `half`.

    Two nearby values each cover half of the distance between them. If the distance is odd, the
    value with the lowest differing bit set takes the extra flip.
    """
    half, flip = col("half"), col("flip")
    max_half_distance = when(half < 2**_HALF, max_distance // 2).otherwise(
        (max_distance - 1) // 2
    )
    covered_distance = 2 * bit_count(flip) - (
        half.bitwiseAND(flip).bitwiseAND(-flip) != 0
    ).cast("int")
    return (
        halves.withColumn(
            "flip", explode(lit(np.array(_build_flip_masks(max_distance), np.int64)))
        )
        .filter(covered_distance <= max_half_distance)
        .withColumn("bucket", half.bitwiseXOR(flip))
    )


def _assign_tiles(halves: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Return (`tile`, `fingerprint`) rows where any two members of a bucket share a small tile."""
    # Halves below this threshold cannot overflow a block, even when combined in the same bucket.
    frequent_halves = halves.groupBy("half").count()
    frequent_halves = frequent_halves.filter(
        col("count") > block_size // len(_build_flip_masks(max_distance))
    )
    radius = ceil(max_distance / 2)
    ball_size = sum(comb(_BITS, n_flipped) for n_flipped in range(radius + 1))
    n_blocks = coalesce("n_blocks", lit(1))
    is_dense = n_blocks > ball_size // len(_build_flip_masks(max_distance))
    skewed_buckets, (n_skewed, n_dense) = materialize_with_counts(
        _assign_buckets(frequent_halves, max_distance)
        .groupBy("bucket")
        .agg(F.ceil(F.sum("count") / block_size).alias("n_blocks"))
        .filter("n_blocks > 1"),
        lit(True),
        is_dense,
    )
    entries = _assign_buckets(halves, max_distance)
    if not n_skewed:
        return entries.select(col("bucket").alias("tile"), "fingerprint")
    entries = entries.join(skewed_buckets, "bucket", "left")
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    tile = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    tiles = (
        entries.filter(~is_dense)
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(tile.alias("tile"), "fingerprint")
    )
    if not n_dense:
        return tiles
    return tiles.union(_expand_hamming_balls(entries.filter(is_dense), radius))


def _expand_hamming_balls(members: DataFrame, radius: int) -> DataFrame:
    """Pair each distinct `fingerprint` with every `tile` value within Hamming distance `radius`."""
    # An explicit partition count stops AQE from coalescing this small input into a single task.
    repartitioned = members.select("fingerprint").repartition(
        get_shuffle_partitions(members), "fingerprint"
    )
    points = repartitioned.distinct().withColumns(
        {"tile": col("fingerprint"), "bit": lit(-1)}
    )
    for _ in range(radius):
        # Each step flips a higher bit than the last. Position `_BITS` is a sentinel for no flip.
        higher_bits = sequence(least(col("bit") + 1, lit(_BITS)), lit(_BITS))
        flipped = expr(f"if(bit < {_BITS}, tile ^ shiftleft(1L, bit), tile)")
        points = points.withColumn("bit", explode(higher_bits)).withColumn(
            "tile", flipped
        )
    return points.select("tile", "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Realign sorted batches to tile boundaries, yielding arrays with one row per input column."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _link_within_tiles(
    tiles: np.ndarray, members: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find within each tile and return the lowest index in each member's component."""
    roots = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    left, offset = np.arange(len(tiles)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            left_roots = roots[matches]
            right_roots = roots[matches + offset]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        offset += 1
    return roots
