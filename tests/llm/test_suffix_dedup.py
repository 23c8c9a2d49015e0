import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrimlake.llm import sorted_runs, suffix_dedup
from scrimlake.llm.queries import suffix_dedup as dedup_corpus
from scrimlake.llm.sorted_runs import front_encode, merge_runs
from scrimlake.llm.suffix_dedup import remove_repeated_passages
from scrimlake.llm.suffix_pass import SuffixPass
from tests.llm.support import make_documents_df, collect_in_order, generate_text
from tests.support import read_input_rows, tuples


def duplicate_byte_masks(texts: list[bytes], window: int) -> list[bytearray]:
    """Compute a mask per text by brute force, with 1 for each byte in a window that occurs more than once."""
    windows = [
        [text[start : start + window] for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(content for text_windows in windows for content in text_windows)
    masks = [bytearray(len(text)) for text in texts]
    for mask, text_windows in zip(masks, windows):
        for start, content in enumerate(text_windows):
            if counts[content] > 1:
                mask[start : start + window] = b"\1" * window
    return masks


def remains(texts: list[str], window: int) -> list[tuple[bytes, int]]:
    encoded = [text.encode() for text in texts]
    return [
        (
            bytes(byte for byte, removed in zip(text, mask) if not removed),
            sum(removed for removed, _ in groupby(mask)),
        )
        for text, mask in zip(encoded, duplicate_byte_masks(encoded, window))
    ]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    actual = list(
        merge_runs(
            [front_encode([(string, string[::-1]) for string in run]) for run in runs]
        )
    )
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert actual == [
        (length, string, string[::-1])
        for length, string in zip(prefix_lengths, strings)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    runs = [
        front_encode([(b"x" * 500 + rng.randbytes(4), None) for _ in range(100)])
        for _ in range(16)
    ]
    match_lengths = []
    common_prefix = sorted_runs.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        match_lengths.append(common_prefix(left, right, known_length) - known_length)
        return match_lengths[-1] + known_length

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    prefix_growth = sum(length for length, *_ in merge_runs(runs)) - sum(
        sum(run.shares) for run in runs
    )
    assert sum(match_lengths) <= prefix_growth < 16 * 500 + 1600


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(st.text("ab", max_size=50).map(str.encode), max_size=8),
    window=st.integers(1, 12),
    data=st.data(),
)
def test_single_pass_covers_exactly_the_duplicate_windows(texts, window, data):
    plan = SuffixPass(
        window, data.draw(st.integers(1, window)), capacity=1000, buckets=3
    )
    blocks = [
        block
        for doc_id, text in enumerate(texts)
        for block in plan.parcels([(doc_id, 0, 0, text)], doc_id)
    ]
    masks = [bytearray(len(text)) for text in texts]
    for doc_id, _, start, end, unresolved in plan.findings(sorted(blocks)):
        assert unresolved is None
        masks[doc_id][start:end] = b"\1" * (end - start)
    assert masks == duplicate_byte_masks(texts, window)


def test_remove_repeated_passages_edge_cases(spark):
    passage = generate_text(1, 90)[:200]
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        passage[1:],
        passage[:100],
        passage[100:],
        "z" * 201,
        "y" * 200,
        None,
    ]
    rows = collect_in_order(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [row["n_removed"] for row in rows] == [200, 200, 0, 0, 0, 201, 0, 0]
    assert (rows[0]["kept_bytes"], rows[0]["removed_spans"]) == (
        b"12",
        [{"start": 1, "end": 201}],
    )
    assert (rows[-1]["n_bytes"], rows[-1]["kept_bytes"], rows[-1]["removed_spans"]) == (
        0,
        b"",
        [],
    )


def test_spans_can_split_multibyte_characters_and_duplicate_rows_match(spark):
    rows = [
        (1, "abcdé"),
        (2, "abcdè"),
        (3, "uvwxyz"),
        (3, "uvwxyz"),
        (3, "0123456"),
        (None, "-uvwxy"),
    ]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = tuples(
        remove_repeated_passages(docs_df, min_bytes=5), "doc_id", "kept_bytes"
    )
    assert actual == [
        (None, b"-"),
        (1, b"\xa9"),
        (2, b"\xa8"),
        (3, b""),
        (3, b""),
        (3, b"0123456"),
    ]


@pytest.mark.parametrize(
    "is_sampled", [True, False], ids=["hot keys known", "buckets overflow"]
)
def test_skewed_keys_are_resolved_in_additional_passes(
    cluster_like, monkeypatch, is_sampled
):
    rng = random.Random(2)
    passes = []
    sort = suffix_dedup._sort
    monkeypatch.setattr(
        suffix_dedup,
        "_sort",
        lambda fragments, plan: passes.append(plan) or sort(fragments, plan),
    )
    if not is_sampled:
        monkeypatch.setattr(suffix_dedup, "_MAX_HOT_KEYS", 0)

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(25)))

    texts = [
        f"{make_noise()}a line that most of the texts have{make_noise()}"
        for _ in range(150)
    ] + [generate_text(1, 20)] * 50
    rows = collect_in_order(
        remove_repeated_passages(
            make_documents_df(cluster_like, texts, 5), min_bytes=40, task_suffixes=64
        )
    )
    assert [(row["kept_bytes"], len(row["removed_spans"])) for row in rows] == remains(
        texts, 40
    )
    assert len(passes) > 1
    assert bool(passes[0].hot_keys) == is_sampled


def test_long_and_periodic_texts(spark):
    long_text = generate_text(3, 30_000)
    texts = [
        long_text + long_text[60_000:70_000] + "end",
        "ab" * 100_000 + generate_text(4),
    ]
    rows = collect_in_order(remove_repeated_passages(make_documents_df(spark, texts)))
    assert [(row["kept_bytes"], len(row["removed_spans"])) for row in rows] == remains(
        texts, 200
    )


def test_corpus_deduplication_matches_brute_force(spark, tiny_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (kept_bytes, n_spans) in zip(texts, remains(texts, 200))
    ]
    rows = collect_in_order(dedup_corpus(spark, tiny_dir))
    assert [
        (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"])
        for row in rows
    ] == expected
