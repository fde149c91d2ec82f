"""Jobs that each apply one operator to the ``documents`` table in a data directory.

When an operator's output is as large as the corpus, the job returns per-document counts and checksums instead. These
are enough to compare two runs or audit a copy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from coppice.llm.anchor_dedup import remove_repeated_words
from coppice.llm.fingerprints import fingerprint
from coppice.llm.host_quality import evaluate_documents
from coppice.llm.jaccard_join import JaccardJoin, SimilaritySettings
from coppice.llm.license_scan import scan_licenses
from coppice.llm.packing import pack_documents
from coppice.llm.sentence_pieces import SentencePieceTokenizer
from coppice.llm.suffix_dedup import remove_repeated_bytes
from coppice.llm.token_store import TokenStore
from coppice.llm.toxicity import ToxicityChain, categories_from_keywords, train_chain
from coppice.sources.tables import read_table
from coppice.workspace import resolve_output_folder


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes and return per-document removal statistics.

    Each substring is kept only in the first document that contains it.
    """
    deduped_df = remove_repeated_bytes(_read_texts(spark, data_dir), min_length=50)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``labels`` table and return each document's category probabilities and toxicity flag."""
    return (
        trained_toxicity_chain(spark, data_dir)
        .score(_read_texts(spark, data_dir))
        .drop("text")
    )


def trained_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train a classifier chain from the single ``toxic`` column of the ``labels`` table."""
    labels_df = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return train_chain(
        _read_texts(spark, data_dir), labels_df, categories_from_keywords("toxic")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by three-word shingle Jaccard similarity (at least 0.9) and return each one's component."""
    return JaccardJoin(
        _read_texts(spark, data_dir), SimilaritySettings(shingle_words=3, threshold=0.9)
    ).components()


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short fingerprint for each document that can identify it even after edits."""
    return _read_texts(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its host's failure rate, and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    quality_df = evaluate_documents(docs, keep_text=False)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, with the count and first and last positions of explicit mentions."""
    scanned_df = scan_licenses(_read_texts(spark, data_dir))
    explicit_matches = F.filter("licenses", lambda match: match["outright"])
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(explicit_matches).cast("long").alias("n_base"),
        array_min(explicit_matches["start"]).alias("first_word"),
        array_max(explicit_matches["start"]).alias("last_word"),
        _format_labels(explicit_matches["label"]).alias("base_labels"),
        _format_labels(col("licenses.label")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def block_anchor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word n-grams and return per-document removal statistics.

    Each n-gram is kept only in the first document that contains it.
    """
    deduped_df = remove_repeated_words(_read_texts(spark, data_dir), window=13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
