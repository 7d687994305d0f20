"""Document fingerprints from closed syncmers.

A k-mer, a sequence of k symbols, is a closed syncmer if its smallest s-mer is its first or its last (Edgar, "Syncmers
are more sensitive than minimizers for selecting conserved k-mers", 2021). Selection depends only on the k-mer, so a
passage has the same anchors regardless of its position, and every window of 2k - s - 1 symbols contains one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.llm.columns import WORD_PATTERN, let, coalesce_empty, positions

CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection settings.

    ``symbol`` is the regex for one symbol: `WORD_PATTERN`, or `CHARACTER_PATTERN` for scripts without word spacing.

    About 2 in k - s + 1 positions become anchors. A text with symbols but no syncmer (only possible below
    2k - s - 1 symbols) gets a single anchor spanning the whole text. Null and blank texts have none.
    """

    k: int = 6
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k - 1:
            raise ValueError("s must be positive and at most k - 2")

    def anchors(self, text: Column | str) -> Column:
        """Return a text's anchors in order, each with its zero-based symbol ``position``, ``length`` and ``hash``."""
        symbols = F.regexp_extract_all(coalesce_empty(text), F.lit(self.symbol), 0)
        return let(
            F.transform(symbols, lambda symbol: F.xxhash64(symbol)), self._anchors_of
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the upper 32 bits of each distinct anchor hash as space-separated hex values, in text order."""
        truncated_hashes = F.transform(
            self.anchors(text), lambda anchor: F.shiftrightunsigned(anchor["hash"], 32)
        )
        return F.array_join(
            F.transform(F.array_distinct(truncated_hashes), lambda value: F.hex(value)),
            " ",
        )

    def _anchors_of(self, symbols: Column) -> Column:
        count = F.size(symbols)
        last_offset = self.k - self.s

        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(
                *(F.get(symbols, start + offset) for offset in range(length))
            )

        def make_anchor(start: Column, length: Column, hash_value: Column) -> Column:
            return F.struct(
                start.alias("position"),
                length.alias("length"),
                hash_value.alias("hash"),
            )

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                boundary_min = F.least(
                    F.get(hashes, start), F.get(hashes, start + last_offset)
                )
                return boundary_min <= F.least(
                    *(F.get(hashes, start + offset) for offset in range(last_offset))
                )

            return F.filter(positions(count - self.k + 1), is_closed_syncmer)

        def build_anchors(starts: Column) -> Column:
            fallback = F.array(make_anchor(F.lit(0), count, F.xxhash64(symbols)))
            syncmer_anchors = F.transform(
                starts,
                lambda start: make_anchor(
                    start, F.lit(self.k), hash_ngram(start, self.k)
                ),
            )
            return F.when((F.size(starts) == 0) & (count > 0), fallback).otherwise(
                syncmer_anchors
            )

        smer_hashes = F.transform(
            positions(count - self.s + 1), lambda start: hash_ngram(start, self.s)
        )
        return let(let(smer_hashes, find_syncmer_starts), build_anchors)


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Add a document-level fingerprint column. It is never null, and identical texts get identical fingerprints."""
    return docs.withColumn(output_col, config.fingerprint(text_col))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty or null fingerprints give 1."""

    def jaccard(anchor_sets: Column) -> Column:
        total = F.size(anchor_sets[0]) + F.size(anchor_sets[1])
        return let(
            F.size(F.array_intersect(anchor_sets[0], anchor_sets[1])),
            lambda overlap: overlap / (total - overlap),
        )

    return let(
        F.array(
            F.split(coalesce_empty(left), " "), F.split(coalesce_empty(right), " ")
        ),
        jaccard,
    )


def find_shared_passages(
    docs: DataFrame,
    pairs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Find the passages shared by each document pair (``doc_id``, ``other_id``).

    Consecutive matching anchors at the same relative offset are chained into a passage, with its ``start``,
    ``other_start`` and ``length`` in symbols and its number of ``anchors``. The n-th occurrence of an anchor is joined
    to its n-th occurrence in the other text, so repetitive text causes no join fan-out. Pairs with no shared anchors,
    or with a null or unknown id, produce no rows. Duplicate input rows count once.
    """
    pairs = pairs.select("doc_id", "other_id").distinct()
    paired_ids = pairs.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id")
    ).distinct()
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).join(paired_ids, "doc_id", "left_semi")
    anchors = texts.distinct().select("doc_id", F.inline(config.anchors("text")))
    anchors = anchors.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("doc_id", "hash").orderBy("position")),
    )
    other_anchors = anchors.select(
        F.col("doc_id").alias("other_id"),
        F.col("position").alias("other_position"),
        "hash",
        "nth",
    )
    matches = pairs.join(anchors, "doc_id").join(
        other_anchors, ["other_id", "hash", "nth"]
    )
    matches = matches.withColumn("shift", F.col("other_position") - F.col("position"))

    diagonal_window = Window.partitionBy("doc_id", "other_id", "shift").orderBy(
        "position"
    )
    after_gap = (
        F.col("position") - F.lag("position").over(diagonal_window)
        > config.k - config.s
    )
    chained = matches.withColumn("after_gap", after_gap).withColumn(
        "passage", F.count_if("after_gap").over(diagonal_window)
    )
    passages = chained.groupBy("doc_id", "other_id", "shift", "passage").agg(
        F.min("position").alias("start"),
        F.min("other_position").alias("other_start"),
        (F.max(F.col("position") + F.col("length")) - F.min("position")).alias(
            "length"
        ),
        F.count("*").alias("anchors"),
    )
    return passages.drop("shift", "passage")
