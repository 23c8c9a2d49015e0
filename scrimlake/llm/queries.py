"""Queries that run each operator with its production settings on all documents in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrimlake.functions.expressions import first_true_name, alias_columns
from scrimlake.llm.corpus import read_documents, read_labels
from scrimlake.llm.exact_dedup import find_exact_copies, without_blanks
from scrimlake.llm.language import identify_languages, train_language_model
from scrimlake.llm.line_dedup import remove_repeated_lines
from scrimlake.llm.mixing import MixLevel, MixConfig, mix
from scrimlake.llm.piece_model import PieceModel
from scrimlake.llm.quality import QualityModel, score_quality, train_quality_model
from scrimlake.llm.secret_scan import SECRET_RULES, find_secrets
from scrimlake.llm.simhash import find_near_copies
from scrimlake.llm.suffix_dedup import remove_repeated_passages
from scrimlake.llm.tokens import encode
from scrimlake.llm.toxicity import score_toxicity, train_toxicity_model

# Sources for each curated domain. All other sources default to the open web.
DOMAINS = {
    "news": ("src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
OPEN_WEB = "web"
MIX_CONFIG = MixConfig(
    levels=(
        MixLevel("domain", {OPEN_WEB: 45, "news": 20, "books": 23, "science": 12}),
        MixLevel("lang", {"en": 55, "de": 15, "fr": 15, "es": 15}, default_weight=2),
        MixLevel("source"),
    ),
    corpus_share=1.0,
    max_epochs=2,
    seed=42,
)


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets, including decoded ones, with counts and a digest of the plaintext secrets."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["layers"]) == 0
    )
    return find_secrets(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_RULES),
        *alias_columns(
            base_sha256=F.sha2(format_spans(plaintext_secrets), 256),
            spans=format_spans(F.col("secrets")),
        ),
        "secrets",
        "too_large",
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of any length across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_documents(spark, corpus_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_runs", "text"
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training mix defined by MIX_CONFIG, with one row each time a document is sampled."""
    return build_training_mix(read_documents(spark, corpus_dir))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Derive `domain` from each document's source, then sample according to MIX_CONFIG."""
    domain = first_true_name(
        {name: F.col("source").isin(*sources) for name, sources in DOMAINS.items()}
    )
    return mix(
        docs.withColumn("domain", F.coalesce(domain, F.lit(OPEN_WEB))), MIX_CONFIG
    )


def sentencepiece_tokens(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = tokenize_and_verify(
        read_documents(spark, corpus_dir), PieceModel.load(model_path)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def tokenize_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the original text)."""
    return encode(docs, model, verify=True).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the heuristic rules and the quality model."""
    scored = score_quality(
        read_documents(spark, corpus_dir), train_corpus_quality_model(spark, corpus_dir)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def train_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train a quality model on the corpus's quality labels."""
    return train_quality_model(
        read_documents(spark, corpus_dir), read_labels(spark, corpus_dir, "quality")
    )


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and map each document to the one retained from its group."""
    digest = F.sha2(without_blanks(F.coalesce("text", F.lit(""))), 256)
    duplicate_groups = find_exact_copies(
        read_documents(spark, corpus_dir).withColumn("text_sha256", digest)
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity(spark: SparkSession, corpus_dir: str, threshold: float = 0.3) -> DataFrame:
    """Return each document's toxicity score and supporting evidence. Held-out labels are excluded from training."""
    docs = read_documents(spark, corpus_dir)
    model = train_toxicity_model(
        docs, read_labels(spark, corpus_dir, "toxic").filter(~_is_held_out())
    )
    predictions = alias_columns(
        held_out=_is_held_out(),
        score="score",
        predicted=(F.col("score") >= threshold).cast("int"),
    )
    return score_toxicity(docs, model).select(
        "doc_id", *predictions, "terms", "neighbours"
    )


def suffix_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 200-byte passages repeated in the corpus and summarise the result for each document."""
    summary_columns = alias_columns(
        n_spans=F.size("removed_spans").cast("bigint"),
        kept_sha256=F.sha2("kept_bytes", 256),
    )
    deduplicated = remove_repeated_passages(read_documents(spark, corpus_dir))
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", *summary_columns, "removed_spans"
    )


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans. Held-out documents are excluded from training."""
    docs = read_documents(spark, corpus_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def simhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return find_near_copies(read_documents(spark, corpus_dir)).select(
        "doc_id", fingerprint_hex, "component_id", "kept"
    )


def _is_held_out() -> Column:
    """Flag the 25% of document ids held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
