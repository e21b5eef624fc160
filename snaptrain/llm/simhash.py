"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from snaptrain.llm.batches import annotate_rows, iter_word_chunks
from snaptrain.llm.columns import add_lookup_columns, text_or_empty, utf8_of
from snaptrain.llm.hamming import find_spanning_edges
from snaptrain.operators.graph import connected_components
from snaptrain.operators.keyed import skew_join
from snaptrain.sources.scratch import materialize

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit set in over half of the shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than
    `shingle_words` words is treated as one shingle, and a text without words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        # Chunks are small enough that 16-bit counters cannot overflow.
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    words, n_words = [], 0
    for chunk in iter_word_chunks(text):
        words, n_words = words[max(len(words) - width + 1, 0) :] + chunk, n_words + len(
            chunk
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < n_words < width:
        yield [b" ".join(words)]


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Add `fingerprint`, `component` and `component_id` to each row and drop the text column.

    Documents share an edge if the Hamming distance between their fingerprints is at most
    `max_distance`. Within each connected component, `component` is the minimum fingerprint and
    `component_id` is the minimum id, which is null only if all its ids are null. Null texts and
    texts without words share fingerprint 0. Duplicate rows are preserved. Fingerprints are
    deduplicated before the search, so the number of copies does not affect it.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    simhash = partial(fingerprint, shingle_words=shingle_words)
    hashed = annotate_rows(
        docs, "fingerprint bigint", lambda text: (simhash(text),), utf8_of(text_col)
    )
    hashed = materialize(hashed.drop(text_col))
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(id_col).alias("least_id"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        materialize(find_spanning_edges(fingerprints, max_distance))
    )

    def build_labels(group: Column) -> dict[str, Column]:
        return {
            "component": coalesce(group["component"], "fingerprint"),
            "component_id": coalesce(group["least_id"], id_col),
        }

    return add_lookup_columns(
        hashed,
        col("fingerprint"),
        _summarise_components(fingerprints, components),
        build_labels,
    )


def _summarise_components(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    """Return `component` and `least_id` by fingerprint, excluding single-document components."""
    members = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    groups = (
        members.groupBy("component")
        .agg(F.min("least_id").alias("least_id"), F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 1")
    )
    keys = members.select(col("fingerprint").alias("key"), "component")
    return skew_join(keys, groups.drop("n_rows"), ["component"])


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group. Pass `options` to `group_near_duplicates`.

    The row with the minimum id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, and arbitrarily if both id and hash are equal. The texts are shuffled once.
    """
    key_json = to_json(struct(id_col, xxhash64(text_or_empty(text_col))))
    key = unhex(md5(key_json)).alias("key")
    sort_key = struct(isnull(id_col), col(id_col).alias("id"), key).alias("rank")
    texts = docs.select(sort_key, col(text_col).alias("text"))
    grouped = group_near_duplicates(texts, "rank", **options)
    retained_keys = (
        grouped.filter(col("rank") == col("component_id")).select("rank.key").distinct()
    )
    deduplicated = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return deduplicated.join(retained_keys, "key", "semi").select("row.*")
