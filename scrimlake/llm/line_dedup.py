"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

An n-gram is `gram` consecutive lines. In each window of `min_run` lines, the n-gram with the
minimum hash is selected as a fingerprint. Identical windows select the same n-gram at the same offset,
so no duplicate run is missed. Only positions that share a fingerprint become candidates.

Implemented entirely with DataFrame expressions. Candidates are grouped rather than compared pairwise,
so the cost per document stays the same even for a run that appears in a third of all documents.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.functions.expressions import alias_columns, named_struct
from scrimlake.llm.corpus import (
    DOC_KEY,
    document_key,
    pack_rows,
    join_on_doc_key,
    unpack_rows,
)
from scrimlake.operators.joins import lookup
from scrimlake.sources.scratch import materialize

_LINE_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, gram: int = 1
) -> DataFrame:
    """Remove duplicate runs of at least `min_run` lines, keeping the first occurrence.

    By default, every repeat of a line is removed, regardless of line or document length.

    Occurrences are ordered by `doc_id` and line number, so the earlier run may be in the same document
    and may overlap the later one. Lines are split on line feeds, trimmed and compared by 64-bit hash.
    Blank lines are ignored when matching, but are removed if they fall inside a duplicate run.

    Replaces `text` and adds `n_lines`, `n_removed_lines` and `removed_runs`, which holds the zero-based
    `first` and `last` line numbers of each maximal removed run.

    Null text stays null and has zero lines; empty text has one. Rows with the same id and text are treated
    as one document and get the same result. Different texts with the same id are ordered by hash.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    hashed = materialize(
        docs.select(*alias_columns(**document_key(), lines=_hash_lines()))
    )
    fingerprints = _winnow(hashed.filter(F.size("lines") >= min_run), min_run, gram)
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    runs = materialize(
        _extend_matches(
            lookup(fingerprints, shared_fingerprints, "fingerprint", "inner"),
            min_run,
            gram,
        )
    )
    position = F.struct(*DOC_KEY, "first")
    earliest = runs.groupBy("hashes").agg(F.min(position).alias("earliest"))
    return _remove_repeated_lines(
        docs,
        lookup(runs, earliest, "hashes", "inner").filter(position > F.col("earliest")),
    )


def _hash_lines() -> Column:
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: named_struct(no=i, text=F.btrim(line, F.lit(_LINE_WHITESPACE))),
    )
    non_blank_lines = F.filter(lines, lambda line: line["text"] != "")
    return F.transform(
        non_blank_lines,
        lambda line: named_struct(no=line["no"], hash=F.xxhash64(line["text"])),
    )


def _winnow(hashed: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return one row per selected n-gram, with its `fingerprint` and the context needed to extend it (`around`)."""
    lines, max_offset = F.col("lines"), min_run - gram

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(lines[start + offset]["hash"] for offset in range(gram)))

    def find_min_ngram_start(run_start: Column) -> Column:
        ngrams = [
            named_struct(hash=hash_ngram(run_start + offset), start=run_start + offset)
            for offset in range(max_offset + 1)
        ]
        return F.array_min(F.array(*ngrams))["start"]

    def build_fingerprint(start: Column) -> Column:
        context = F.array(
            *(
                F.get(lines, start + offset)
                for offset in range(-max_offset, max(min_run, 2))
            )
        )
        return named_struct(fingerprint=hash_ngram(start), around=context)

    ngram_starts = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(lines) - min_run), find_min_ngram_start)
    )
    return hashed.select(
        *DOC_KEY, F.inline(F.transform(ngram_starts, build_fingerprint))
    )


def _extend_matches(matches: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Extend each matching n-gram to every window of `min_run` lines that contains it.

    A longer match produces a chain of overlapping runs. Single-line runs cannot overlap, so they are
    also extended to two lines to cover blank lines inside a match.
    """
    runs = []
    for start, length in product(
        range(min_run - gram + 1), range(min_run, max(min_run, 2) + 1)
    ):
        lines = [F.col("around")[start + offset] for offset in range(length)]
        hashes = F.array(*(line["hash"] for line in lines))
        runs.append(
            named_struct(hashes=hashes, first=lines[0]["no"], last=lines[-1]["no"])
        )
    return matches.select(*DOC_KEY, F.inline(F.array(*runs))).dropna(
        subset=["first", "last"]
    )


def _remove_repeated_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    runs = F.col("runs")
    start_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["first"] > F.get(runs, i - 1)["last"] + 1, F.lit(True)
        ),
    )
    end_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            F.get(runs, i + 1)["first"] > run["last"] + 1, F.lit(True)
        ),
    )
    merged_runs = F.zip_with(
        start_runs,
        end_runs,
        lambda start, end: named_struct(first=start["first"], last=end["last"]),
    )
    deletions = duplicates.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs")
    )
    packed_docs = pack_rows(docs, **document_key(), lines=F.split("text", "\n"))
    joined = join_on_doc_key(
        packed_docs, deletions.select(*DOC_KEY, merged_runs.alias("runs"))
    )

    def get_kept_indices_before(run_index: Column) -> Column:
        first = F.coalesce(F.get(runs, run_index - 1)["last"] + 1, F.lit(0))
        last = F.coalesce(F.get(runs, run_index)["first"], F.size("lines")) - 1
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

    kept_indices = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(runs)), get_kept_indices_before)
    )
    kept_lines = F.when(runs.isNull(), F.col("lines")).otherwise(
        F.transform(kept_indices, lambda i: F.col("lines")[i])
    )
    removed_runs = F.coalesce(runs, F.array())
    return unpack_rows(
        joined,
        text=F.array_join(kept_lines, "\n"),
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed_lines=F.aggregate(
            removed_runs,
            F.lit(0),
            lambda acc, run: acc + run["last"] - run["first"] + 1,
        ),
        removed_runs=removed_runs,
    )
