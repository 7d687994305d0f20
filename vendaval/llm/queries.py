"""Entry points that run each operator on a folder containing the ``documents`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm import decontamination, mixing, sharding, token_files
from vendaval.llm.columns import coalesce_empty, word_count
from vendaval.llm.jaccard_join import jaccard_components
from vendaval.llm.line_dedup import deduplicate_lines
from vendaval.llm.pseudonyms import pseudonymize
from vendaval.llm.quality import fit_quality_model
from vendaval.llm.tokenizer import Vocabulary
from vendaval.session import materialize, new_scratch_path

NUM_SHARDS = 16
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

PSEUDONYM_SECRET_CONF = "spark.vendaval.pseudonymSecret"
# Fallback when the config is unset. This key is public and offers no protection: set your own for real personal data.
DEMONSTRATION_KEY = "demonstration"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and degree, at Jaccard threshold 0.85 over four-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), width=4, similarity=0.85
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(spark, special_as_text=False)
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, path, vocabulary, token_files.TokenFileLayout(end_id=2)
    )
    return token_files.read_documents(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement across 16 shards, and its shard if the layout were expanded to 17."""
    content = coalesce_empty("text").cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    grown_shard = sharding.place(
        F.col("doc_id"), sharding.build_uniform_layout(NUM_SHARDS + 1)
    )["shard"].alias("grown_shard")
    return sharding.shard_rows(docs, sharding.build_uniform_layout(NUM_SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace card, phone and ID numbers, addresses and dates in each text with linkable pseudonyms."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, DEMONSTRATION_KEY)
    return pseudonymize(
        read_table(spark, folder, "documents").select("doc_id", "text"), key
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and keep flag from a weakly supervised classifier."""
    docs = read_table(spark, folder, "documents")
    return fit_quality_model(docs).score(docs).select("doc_id", "keep", "quality_score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a verbatim or paraphrased benchmark item, along with the closest match."""
    docs = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return decontamination.build_contamination_report(docs, leaks)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to take from each document for a mix 1.5 times the corpus size, capped at two epochs."""
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = mixing.plan_mix(
        materialize(doc_sizes, "sizes"),
        mixing.cycled_weights(MIX_WEIGHTS),
        MIX_SHARE,
        MIX_EPOCHS,
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = deduplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )
