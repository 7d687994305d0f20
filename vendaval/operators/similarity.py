"""Find strings within edit distance 1 without comparing all pairs in a group.

Two strings differ by one substitution if deleting the same position from both gives the same result, and by one
insertion if deleting a character from one gives the other. Each distinct string is therefore indexed under itself and
its deletion variants, and only strings that share an index key are compared. The number of strings per key depends on
the alphabet, not on the group size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaval.operators.keyed import lookup_join
from vendaval.session import materialize, get_shuffle_partitions

# Rows with identical text are salted into tiles of about this many rows, to spread pair generation across all tasks.
_TILE_ROWS = 256


def find_pairs_within_one_edit(
    df: DataFrame, id_col: str, group: str, text: str
) -> DataFrame:
    """Return ``id_low``, ``id_high`` and ``distance`` for row pairs in the same ``group`` within edit distance 1.

    An edit inserts, deletes or substitutes one code point of ``text``.
    """
    df, spellings = _spellings(df.select(id_col, group, text))
    return _expand_to_row_pairs(
        _assign_tiles(df, spellings), _match_spellings(spellings)
    )


def find_edges_within_one_edit(
    df: DataFrame, id_col: str, group: str, text: str
) -> DataFrame:
    """Return a subset of `find_pairs_within_one_edit` with the same connectivity: n identical texts give n - 1 edges."""
    df, spellings = _spellings(df.select(id_col, group, text))
    edges = (
        _assign_tiles(df, spellings)
        .select("spelling", "id")
        .union(_match_spellings(spellings).select("a", "b"))
    )
    return edges.toDF("id_low", "id_high").where(F.col("id_low") < F.col("id_high"))


def _spellings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of multi-row groups, and those groups' distinct texts (spellings) keyed by lowest row id."""
    df = df.toDF("id", "group", "text").dropna()
    multi_row_groups = (
        df.groupBy("group").count().where(F.col("count") > 1).select("group")
    )
    df = materialize(lookup_join(df, multi_row_groups, "group", "left_semi"), "texts")
    spellings = df.groupBy("group", "text").agg(
        F.min("id").alias("spelling"), F.count("*").alias("size")
    )
    return df, materialize(
        spellings.withColumn("tiles", F.ceil(F.col("size") / _TILE_ROWS)), "spellings"
    )


def _assign_tiles(df: DataFrame, spellings: DataFrame) -> DataFrame:
    join_key = F.struct("group", "text").alias("written")
    joined = lookup_join(
        df.select("id", join_key),
        spellings.select(join_key, "spelling", "tiles"),
        "written",
        "inner",
    )
    return joined.select(
        "spelling", F.pmod(F.xxhash64("id"), "tiles").alias("tile"), "id"
    )


def _find_candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return spelling pairs ``a`` < ``b`` at edit distance 1, plus rare false positives from hash collisions."""
    text, position = F.col("text"), F.col("at")
    variants = spellings.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(text)))
    ).select(
        F.xxhash64(
            "group", F.concat(F.left(text, position), F.substr(text, position + 2))
        ).alias("rest"),
        "spelling",
        F.when(position < F.length(text), position).alias("deleted"),
    )
    window = Window.partitionBy("rest")
    shared = variants.withColumn(
        "shared", F.min("spelling").over(window) < F.max("spelling").over(window)
    ).where("shared")
    shared = materialize(shared.drop("shared"), "shared-entries")
    joined = shared.toDF("rest", "a", "deleted_a").join(
        shared.toDF("rest", "b", "deleted_b"), "rest"
    )
    is_single_edit = (F.col("deleted_a") == F.col("deleted_b")) | F.col(
        "deleted_b"
    ).isNull()
    pairs = joined.where(is_single_edit & (F.col("a") != F.col("b")))
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _match_spellings(spellings: DataFrame) -> DataFrame:
    """Return spelling pairs ``a`` <= ``b`` within edit distance 1, including self-pairs for duplicated spellings."""

    def select_with_suffix(side: str) -> DataFrame:
        suffixed_cols = (
            F.col(name).alias(f"{name}_{side}") for name in ("group", "text", "tiles")
        )
        return spellings.select(F.col("spelling").alias(side), *suffixed_cols)

    self_pairs = spellings.where(F.col("size") > 1).select("spelling", "spelling")
    pairs = (
        _find_candidate_pairs(spellings)
        .union(self_pairs)
        .join(select_with_suffix("a"), "a")
        .join(select_with_suffix("b"), "b")
    )
    scored = pairs.withColumn("distance", F.levenshtein("text_a", "text_b"))
    matches = scored.where(
        (F.col("group_a") == F.col("group_b")) & (F.col("distance") <= 1)
    )
    return matches.select("a", "b", "tiles_a", "tiles_b", "distance")


def _expand_to_row_pairs(tiled_rows: DataFrame, matches: DataFrame) -> DataFrame:
    # Tiles are small before the join and large after it, so set the partition count to prevent AQE from coalescing them.
    num_partitions = get_shuffle_partitions(tiled_rows.sparkSession)
    pairs = matches
    for side in ("a", "b"):
        tile_id = F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        pairs = pairs.withColumn(f"tile_{side}", tile_id).repartition(
            num_partitions, "a", "b", f"tile_{side}"
        )
    for side in ("a", "b"):
        pairs = pairs.join(
            tiled_rows.toDF(side, f"tile_{side}", f"id_{side}"),
            [side, f"tile_{side}"],
            "left",
        )
    return pairs.where(
        (F.col("distance") > 0) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_low"),
        F.greatest("id_a", "id_b").alias("id_high"),
        "distance",
    )
