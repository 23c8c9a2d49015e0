import random
import re
from itertools import combinations

import pytest
import xxhash

from scrimlake.llm.queries import simhash_dedup
from scrimlake.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_copies,
)
from tests.llm.support import make_documents_df, collect_in_order, generate_text
from tests.support import read_input_rows, tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        " \n",
        "One",
        "one  TWO\tthree",
        "É a b c d e",
        "a b c d a b c d a b c d",
        generate_text(1, 70_000),
    ]
    fingerprints = collect_in_order(
        find_near_copies(make_documents_df(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "blocks", "tile_size", "crowd_size"),
    [
        (4, None, 1024, None),
        (4, 7, 16, None),
        (2, 3, 5, None),
        (4, None, 4, 10),
        (4, None, 16, 1),
        (3, None, 16, 1),
    ],
)
def test_edges_produce_same_components_as_brute_force(
    cluster_like, max_distance, blocks, tile_size, crowd_size
):
    rng, values = random.Random(0), set()
    for size in (250, 20, 20, 5, 1, 1):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            cluster.append(
                rng.choice(cluster[:9])
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        values |= {value - 2**63 for value in cluster}
    fingerprints_df = cluster_like.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = tuples(
        build_similarity_edges(
            fingerprints_df, max_distance, blocks, tile_size, crowd_size
        )
    )
    similar_pairs = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert find_connected_components(values, edges) == find_connected_components(
        values, similar_pairs
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_midpoint_edges_respect_inclusive_max_distance(spark, max_distance):
    at_threshold = -(2**63) + 2 ** (max_distance - 1) - 1
    beyond_threshold = sum(
        1 << 10 + (max_distance + 1) * step for step in range(max_distance + 1)
    )
    fingerprints_df = spark.createDataFrame(
        [(0,), (at_threshold,), (beyond_threshold,)], "fingerprint bigint"
    )
    edges = tuples(build_similarity_edges(fingerprints_df, max_distance, crowd_size=1))
    assert set(map(frozenset, edges)) == {frozenset({0, at_threshold})}


def test_keeps_one_row_per_component(spark):
    text = generate_text(2, 3000)
    rows = [
        (5, text),
        (5, text),
        (9, text.upper() + " more"),
        (None, text),
        (7, generate_text(3)),
        (3, None),
        (8, " "),
    ]
    docs = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert tuples(find_near_copies(docs), "doc_id", "component_id", "kept") == [
        (None, 5, False),
        (3, 3, True),
        (5, 5, True),
        (5, 5, True),
        (7, 7, True),
        (8, 3, False),
        (9, 5, False),
    ]
    assert tuples(drop_near_duplicates(docs), "doc_id") == [(3,), (5,), (7,)]


def test_full_corpus_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_input_rows(sample_dir, "documents")
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if distance(fingerprints[left], fingerprints[right]) <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert tuples(
        simhash_dedup(spark, sample_dir), "doc_id", "fingerprint", "component_id"
    ) == sorted(expected)
