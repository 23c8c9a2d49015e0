"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance d, split into b blocks, match on at least b - d blocks.
Each combination of b - d blocks defines a hash table. Fingerprints that share a bucket in any table
are candidate pairs, which are then verified by Hamming distance. There are no false negatives.

A large cluster of near-duplicates creates hot buckets under any blocking. Its fingerprints are linked
through Hamming-space midpoints instead, at a cost per fingerprint that is independent of cluster size.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns
from scrimlake.llm.arrays import counts_to_offsets, batch_by_size, concat_ranges
from scrimlake.llm.corpus import (
    DOC_KEY,
    document_key,
    make_batched_udf,
    pack_rows,
    unpack_rows,
    exclude_documents,
)
from scrimlake.operators.graph import connected_components
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20
_MAX_TABLES = 512
_BUCKET_KEY = ["table", "key"]
# Shuffling one midpoint takes about as long as comparing this many pairs.
_PAIRS_PER_MIDPOINT = 64
_MIDPOINTS_PER_TASK = 1 << 22


def find_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add a 64-bit `fingerprint`, a `component_id` and a `kept` flag marking each component's canonical document.

    ASCII letters are lowercased and text is split on ASCII whitespace. A fingerprint bit is set if
    it is set in over half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words
    forms one shingle. Fingerprints within Hamming distance `max_distance` are linked, and each
    connected component is identified by its smallest `doc_id`.

    Texts with no words, including nulls, have fingerprint 0 and are linked as usual. Rows with the
    same id and text get the same result; `drop_near_duplicates` keeps one of them.
    If different texts share a component's smallest id, the one with the smallest hash is kept.
    """
    joined = pack_rows(docs, **document_key()).join(
        _resolve_duplicates(docs, shingle_words, max_distance), DOC_KEY
    )
    return unpack_rows(
        joined, fingerprint="fingerprint", component_id="component_id", kept="kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one row per component found by `find_near_copies`, with the input columns unchanged."""
    return exclude_documents(
        docs,
        _resolve_duplicates(docs, shingle_words, max_distance).filter(~F.col("kept")),
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_blocks: int | None = None,
    tile_size: int = 1024,
    crowd_size: int | None = None,
) -> DataFrame:
    """Return edges (`one`, `other`) that connect distinct fingerprints exactly as all pairs within `max_distance` would.

    `num_blocks`, `tile_size` and `crowd_size` affect performance but never the components. By default there
    are just enough blocks to make unrelated collisions rare. Buckets are compared in tiles of about
    `tile_size` fingerprints. Buckets larger than `crowd_size` are linked through midpoints, by default
    whenever that is cheaper. This bounds the work per fingerprint regardless of data skew.
    """
    if not 0 <= max_distance < (num_blocks or _BITS) <= _BITS:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    masks = _build_table_masks(
        num_blocks or _choose_block_count(fingerprints.count(), max_distance),
        max_distance,
    )
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))
    entries = fingerprints.select("fingerprint", F.posexplode(keys).alias(*_BUCKET_KEY))
    candidate_buckets = entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > 1)
    tile_count = F.ceil(F.col("count") / tile_size)
    tile_cols = alias_columns(
        tile=F.pmod(F.xxhash64("fingerprint"), tile_count),
        last_tile=tile_count - 1,
        is_crowded=F.col("count")
        > float(crowd_size or _PAIRS_PER_MIDPOINT * _count_midpoints(max_distance)),
    )
    members = F.collect_list("fingerprint").alias("members")
    tiles = materialize(
        lookup(entries, candidate_buckets, _BUCKET_KEY, "inner")
        .groupBy(*_BUCKET_KEY, *tile_cols)
        .agg(members)
    )

    edges = _build_tile_edges(tiles.filter(~F.col("is_crowded")), max_distance)
    hot_fingerprints = (
        tiles.filter(F.col("is_crowded"))
        .select(F.explode("members").alias("fingerprint"))
        .distinct()
    )
    num_partitions = math.ceil(
        hot_fingerprints.count() * _count_midpoints(max_distance) / _MIDPOINTS_PER_TASK
    )
    return (
        edges.union(
            _build_midpoint_edges(hot_fingerprints, max_distance, num_partitions)
        )
        if num_partitions
        else edges
    )


def _build_tile_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Distribute each bucket's tile pairs across the cluster and return spanning forests of the matching fingerprints."""
    left = tiles.select(
        *_BUCKET_KEY,
        *alias_columns(
            low="tile", high=F.explode(F.sequence("tile", "last_tile")), left="members"
        ),
    )
    right = tiles.select(
        *_BUCKET_KEY,
        *alias_columns(
            low=F.explode(F.sequence(F.lit(0), "tile")), high="tile", right="members"
        ),
    )
    tile_pairs = left.join(right, [*_BUCKET_KEY, "low", "high"]).select("left", "right")
    return tile_pairs.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "one bigint, other bigint",
    )


def _build_midpoint_edges(
    fingerprints: DataFrame, max_distance: int, num_partitions: int
) -> DataFrame:
    """Probe all points within half `max_distance` of each fingerprint and link it to each point's nearest fingerprint.

    Both members of a matching pair probe a common midpoint and are within `max_distance` of its nearest
    fingerprint, so they are connected. Rows per point cannot exceed probes per fingerprint, so there are no hot keys.
    """
    fingerprint, point, bit = map(F.col, ("fingerprint", "point", "bit"))
    probes = fingerprints.repartition(num_partitions, "fingerprint").withColumns(
        {"point": fingerprint, "bit": F.lit(_BITS)}
    )
    for _ in range(math.ceil(max_distance / 2)):
        # Flip bits from high to low so each point is generated once. -1 means no further flips.
        probes = probes.withColumn(
            "bit", F.explode(F.sequence(F.lit(-1), F.greatest(bit - 1, F.lit(-1))))
        )
        probes = probes.withColumn(
            "point", point.bitwiseXOR(F.expr("if(bit < 0, 0L, shiftleft(1L, bit))"))
        )
    distance_window = Window.partitionBy("point").orderBy(
        F.bit_count(fingerprint.bitwiseXOR(point)), "fingerprint"
    )
    nearest = F.first(fingerprint).over(distance_window)
    edges = probes.repartition(num_partitions, "point").select(
        *alias_columns(one=fingerprint, other=nearest)
    )
    return edges.filter(
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))).between(1, max_distance)
    )


def _count_midpoints(max_distance: int) -> int:
    return sum(
        math.comb(_BITS, flips) for flips in range(math.ceil(max_distance / 2) + 1)
    )


def _resolve_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one result row per DOC_KEY. Equal fingerprints share a graph node, so exact duplicates add no edges."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_batched_udf(
        lambda texts: [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ],
        "bigint",
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_fingerprints = materialize(
        docs.select(
            "doc_id",
            *alias_columns(**document_key(), fingerprint=fingerprint_udf(text)),
        )
    )
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(doc_struct).alias("first"))
    )

    components = connected_components(
        build_similarity_edges(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_docs = nodes.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = lookup(nodes, canonical_docs, "component", "inner").select(
        "fingerprint", "leader"
    )
    result_cols = alias_columns(
        component_id="leader.doc_id", kept=doc_struct == F.col("leader")
    )
    return materialize(
        lookup(
            doc_fingerprints.distinct(), canonical_lookup, "fingerprint", "inner"
        ).select(*DOC_KEY, "fingerprint", *result_cols)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _build_table_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Return the bitmask selecting each hash table's blocks, as a signed 64-bit integer."""
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = map(sum, combinations(block_masks, num_blocks - max_distance))
    return [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]


def _choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that gives each table at least `num_fingerprints` keys, subject to `_MAX_TABLES`."""
    num_blocks = max_distance + 1
    while (
        num_blocks < _BITS
        and 2 ** (_BITS * (num_blocks - max_distance) / num_blocks) < num_fingerprints
    ):
        if len(_build_table_masks(num_blocks + 1, max_distance)) > _MAX_TABLES:
            break
        num_blocks += 1
    return num_blocks


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch[side].flatten().to_numpy() for side in ("left", "right"))
        left_sizes, right_sizes = (
            pc.list_value_length(batch[side]).to_numpy() for side in ("left", "right")
        )
        candidate_offsets = np.repeat(counts_to_offsets(right_sizes)[:-1], left_sizes)
        candidate_counts = np.repeat(right_sizes, left_sizes)
        forest = np.empty((2, 0), np.int64)
        for chunk in batch_by_size(candidate_counts, _PAIR_BATCH_SIZE):
            src = np.repeat(left[chunk], candidate_counts[chunk])
            dst = right[
                concat_ranges(candidate_offsets[chunk], candidate_counts[chunk])
            ]
            is_match = (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            ) & (src != dst)
            forest = _build_spanning_forest(
                np.hstack([forest, [src[is_match], dst[is_match]]])
            )
        yield pa.record_batch(list(forest), names=["one", "other"])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]
