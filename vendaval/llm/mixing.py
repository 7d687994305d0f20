"""Mixing data sources according to target weights.

Each source gets a token budget, and its documents are ordered by hash. The mix takes as many full passes (epochs) over
them as the budget allows, followed by a partial pass that uses up the remaining tokens exactly.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import WHITESPACE_CHARS, positions, temp_column_name
from vendaval.llm.prefix_sums import hash_range, with_prefix_sum
from vendaval.operators.numbering import number_rows
from vendaval.session import materialize

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    weight = F.coalesce(
        *(
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ),
        F.lit(0),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        )
        weight_index = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by allocating ``share`` times the total ``source_size`` in proportion to ``weight``.

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    If tokens remain unallocated, the mix is smaller than requested. Null and negative weights are treated as 0.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    sources = materialize(sources, "sources")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_tokens = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = max_tokens <= weight * tokens_per_weight
        total_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (share * total_size - capped_tokens) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_tokens_per_weight <= tokens_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(max_tokens, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 4.0,
    *,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each document's source, and the tokens ``taken`` from the document.

    ``size`` names the token count column; nulls are treated as 0. The tokens taken from a source across all epochs sum
    to its rounded target, so at most one document per source is truncated. A null source is treated as a separate
    source, duplicate rows count separately, and null ids are valid. Empty input produces empty output.
    ``docs`` is scanned three times, so materialize expensive token counts first.
    """
    token_count = F.coalesce(F.col(size).cast("bigint"), F.lit(0))
    source_name = F.col(source).alias("source")
    source_sizes = materialize(
        docs.groupBy(source_name).agg(F.sum(token_count).alias("source_size")),
        "source-sizes",
    )
    join_key = temp_column_name("source")
    quota_col = temp_column_name("quota")
    offset_col = temp_column_name("before")
    # Wrap the join key in a struct, which is never null, so that the null source also matches its target.
    quotas = compute_source_targets(weighting(source_sizes), share, max_epochs).select(
        F.struct("source").alias(join_key),
        F.struct("source_size", "target").alias(quota_col),
    )
    sort_hash = F.xxhash64(F.lit(seed), doc_id)
    with_offsets = with_prefix_sum(
        docs.withColumn(join_key, F.struct(source_name)).join(quotas, join_key),
        offset_col,
        token_count,
        group=F.col(source),
        key_range=hash_range(docs.sparkSession, sort_hash),
        order=[sort_hash, F.col(doc_id), token_count],
    )
    source_size = F.col(quota_col)["source_size"]
    target = F.col(quota_col)["target"]
    budget = F.round(target).cast("bigint")
    epoch_size = F.greatest(source_size, F.lit(1))
    partial_epoch_tokens = F.greatest(
        F.lit(0), F.least(token_count, budget % epoch_size - F.col(offset_col))
    )
    tokens_taken = (
        _integer_divide(budget, epoch_size) * token_count + partial_epoch_tokens
    )
    return with_offsets.withColumns(
        {"source_size": source_size, "target": target, "taken": tokens_taken}
    ).drop(join_key, quota_col, offset_col)


def apply_mix(
    plan: DataFrame, *, size: str = "size", cut_text: str | None = None
) -> DataFrame:
    """Explode `plan_mix` output into one row per document and zero-based ``epoch``, with the tokens ``taken`` in each.

    If a budget runs out partway through a document, its last row takes only some of its tokens. If tokens are words,
    pass the text column name as ``cut_text`` to truncate that row's text. Documents without tokens are dropped.
    """
    token_count = F.greatest(F.col(size).cast("bigint"), F.lit(1))
    epoch_col = temp_column_name("epoch")
    num_epochs = _integer_divide(F.col("taken") + token_count - 1, token_count).cast(
        "int"
    )
    mixed = plan.withColumn(epoch_col, F.explode(positions(num_epochs)))
    mixed = mixed.withColumns(
        {
            "epoch": F.col(epoch_col),
            "taken": F.least(
                token_count, F.col("taken") - F.col(epoch_col) * token_count
            ),
        }
    )
    if cut_text:
        words = F.split(
            cut_text, rf"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
        )
        truncated = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
        mixed = mixed.withColumn(
            cut_text,
            F.when(F.col("taken") < token_count, truncated).otherwise(F.col(cut_text)),
        )
    return mixed.drop(epoch_col)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
