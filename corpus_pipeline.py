"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last returns the same columns as ``documents``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm import decontamination, mixing, sharding
from vendaval.llm.columns import word_count, temp_column_name
from vendaval.llm.jaccard_join import drop_near_duplicates
from vendaval.llm.quality import fit_quality_model
from vendaval.llm.queries import (
    MIX_EPOCHS,
    MIX_SHARE,
    MIX_WEIGHTS,
    NUM_SHARDS,
    read_table,
)
from vendaval.session import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit an unsupervised quality classifier and drop the documents it rejects, along with null and blank texts."""
    return fit_quality_model(docs).select(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles).

    Texts with no words and rows with a null ID never match anything and are kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and blank texts are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget, emitting a document once for each epoch that selects it.

    In each source, the copy that crosses the budget is truncated and its ``n_chars`` is updated. Texts with no words
    are never selected, and documents with a null source are treated as a separate source.
    """
    row_col = temp_column_name("row")
    sized_df = docs.select(
        "doc_id",
        "source",
        "text",
        word_count("text").alias("size"),
        F.struct("*").alias(row_col),
    )
    sized_df = sized_df.withColumn(row_col, F.col(row_col).withField("text", F.lit("")))
    mix_plan = mixing.plan_mix(
        sized_df, mixing.cycled_weights(MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    mixed_df = mixing.apply_mix(mix_plan, cut_text="text")
    restored_row = F.col(row_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("taken") < F.col("size"), F.length("text")).otherwise(
            F.col(row_col)["n_chars"]
        )
        restored_row = restored_row.withField("n_chars", n_chars)
    return mixed_df.select(restored_row.alias(row_col)).select(f"{row_col}.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` columns. All copies of a document go to the same shard."""
    return sharding.shard_rows(docs, sharding.build_uniform_layout(NUM_SHARDS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_steps(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
