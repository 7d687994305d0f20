"""Named suites of column-level data quality rules. A suite validates a DataFrame in one pass and never drops rows."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.operators.guards import require_columns


@dataclass(frozen=True)
class Rule:
    """An expectation on one column. Rules are plain data, so suites can be serialized and edited."""

    name: str
    kind: str
    column: str
    arguments: dict = field(default_factory=dict)

    def named(self, name: str) -> Self:
        """Return a copy of this rule with the given name."""
        return replace(self, name=name)

    def holds(self, df: DataFrame) -> Column:
        """Return a boolean column indicating whether each row passes the rule, or null if the row is not checked."""
        value = F.col(self.column)
        match self.kind:
            case "not_null":
                return value.isNotNull()
            case "match_regex":
                return value.rlike(self.arguments["pattern"])
            case "between":
                return value.between(self.arguments["low"], self.arguments["high"])
            case "of_type":
                return F.lit(dict(df.dtypes)[self.column] == self.arguments["type"])
        raise ValueError(f"Unknown kind of rule: {self.kind}")


def not_null(column: str) -> Rule:
    """Expect every value to be non-null. Empty strings pass."""
    return Rule("not_null", "not_null", column)


def match_regex(column: str, pattern: str) -> Rule:
    """Expect every non-null value to contain a match for ``pattern``."""
    return Rule("match_regex", "match_regex", column, {"pattern": pattern})


def between(column: str, low: float, high: float) -> Rule:
    """Expect every non-null value to be between ``low`` and ``high``, inclusive."""
    return Rule("between", "between", column, {"low": low, "high": high})


def of_type(column: str, type_name: str) -> Rule:
    """Expect the column to have the given Spark SQL type. On a mismatch, every row counts as unexpected."""
    return Rule("of_type", "of_type", column, {"type": type_name})


@dataclass(frozen=True)
class Suite:
    """A named set of rules that are checked together."""

    name: str
    rules: tuple[Rule, ...]

    def to_json(self) -> str:
        """Serialize the suite to JSON that `from_json` can load."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a suite from the output of `to_json`."""
        data = json.loads(text)
        return cls(data["name"], tuple(Rule(**rule) for rule in data["rules"]))

    def check(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return total, checked and unexpected row counts for each rule, optionally grouped by the ``per`` columns."""
        require_columns(
            df.columns,
            (rule.column for rule in self.rules),
            f"the table that {self.name} checks",
        )

        def build_metrics(rule: Rule) -> Column:
            is_valid = rule.holds(df)
            return F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.lit(rule.column).alias("column_name"),
                F.count("*").alias("total_rows"),
                F.count(is_valid).alias("checked_rows"),
                F.count_if(~is_valid).alias("unexpected_rows"),
            )

        metrics = df.groupBy(*per).agg(
            F.array(*map(build_metrics, self.rules)).alias("tallies")
        )
        return metrics.select(
            *per, F.lit(self.name).alias("suite"), F.inline("tallies")
        ).withColumns(
            {
                "unexpected_share": F.try_divide("unexpected_rows", "checked_rows"),
                "success": F.col("unexpected_rows") == 0,
            }
        )


def find_duplicate_values(df: DataFrame, key: Column) -> DataFrame:
    """Return each duplicated ``key_value`` with its ``row_count``. Nulls are ignored, as in a unique index on ``key``."""
    counts = df.groupBy(key.alias("key_value")).agg(F.count("*").alias("row_count"))
    return counts.where(F.col("key_value").isNotNull() & (F.col("row_count") > 1))
