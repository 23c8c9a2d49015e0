"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last pass every input column through unchanged, regardless of its name. Empty input produces
empty output, and a null ID, language or source is treated as a regular value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.llm.corpus import pack_rows, read_documents, unpack_rows
from scrimlake.llm.exact_dedup import drop_exact_duplicates
from scrimlake.llm.piece_model import PieceModel
from scrimlake.llm.quality import score_quality
from scrimlake.llm.queries import (
    tokenize_and_verify,
    train_corpus_quality_model,
    build_training_mix,
)
from scrimlake.llm.simhash import drop_near_duplicates
from scrimlake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality rules or by the model trained on the corpus labels.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    scored = score_quality(
        pack_rows(docs, text="text"), train_corpus_quality_model(spark, sf_dir)
    )
    return unpack_rows(scored.filter(F.col("kept")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID.

    Null texts are treated as empty, and identical rows count as duplicates.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates.

    Texts with no words form a single cluster, and identical rows count as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix.

    Null and empty texts are never sampled, and duplicate rows are sampled the same number of times.
    """
    return unpack_rows(
        build_training_mix(
            pack_rows(docs, doc_id="doc_id", text="text", lang="lang", source="source")
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to its text. Null and empty texts have no tokens."""
    encoded = tokenize_and_verify(docs, PieceModel.load())
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
