"""Five-stage pipeline that turns raw documents into packed training sequences.

Filters run first, so that deduplication never keeps a copy that a filter would then drop. Near-duplicate documents are
dropped before repeated passages are removed, so that they leave no fragments behind.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from coppice.llm.frames import materialize
from coppice.llm.host_quality import evaluate_documents
from coppice.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from coppice.llm.queries import packed_pieces, trained_toxicity_chain
from coppice.llm.suffix_dedup import remove_repeated_bytes
from coppice.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive, or from low-quality hosts."""
    evaluated_df = evaluate_documents(
        docs.select("text", "source", _passthrough_struct())
    )
    return (
        evaluated_df.filter("kept")
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled ones in ``sf_dir``. Keep empty texts."""
    scored_df = trained_toxicity_chain(spark, sf_dir).score(
        docs.select("text", struct("*").alias("row"))
    )
    return scored_df.filter(~col("toxic")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of near-duplicate or identical rows. Rows with no id or no words are kept."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte span found in an earlier document, on character boundaries, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Those with nothing removed are kept unchanged, even if null or empty.
    """
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", _passthrough_struct()),
        min_length=50,
        whole_characters=True,
    )
    text = when(isnotnull("row.text"), col("kept").cast("string"))
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter(~is_modified | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of at most 2,048 tokens and return the pieces with their ids.

    Null text is treated as empty.
    """
    return packed_pieces(docs)


def _passthrough_struct() -> Column:
    """Wrap the row in a struct to avoid name collisions with an operator's columns. Non-null text is set to empty."""
    return struct("*").withField("text", when(isnotnull("text"), "")).alias("row")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input produces empty output.

    Each stage's result is materialized as Parquet under the stage name in ``output`` (by default, in the shared
    folder), and the next stage reads it from there.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), output and f"{output}/{name}")
    return docs
