"""Operators for slowly changing dimension type 2 (SCD2) tables.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for open versions), and
``is_current`` flags the active version. Two changes on the same day produce a zero-length version.

Stored history may be edited manually, so these operators do not assume it is consistent. Conflicts between versions of
a key are resolved by the highest version id. Rows with a null key predate key tracking and are treated as independent
entities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendaval.functions.dates import date_range
from vendaval.operators.frames import union_by_name
from vendaval.operators.keyed import (
    last_per_key,
    lookup_join,
    sort_key,
    enable_skew_join,
)
from vendaval.operators.timeline import Timeline

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
REPLAYED = "replayed"


def is_valid_on(as_of_date: Column | date) -> Column:
    """Return whether a version's validity interval contains ``as_of_date``."""
    return (F.col("valid_from") <= as_of_date) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    )


def has_valid_interval() -> Column:
    """Return whether a version's validity interval is non-empty (neither zero-length nor reversed)."""
    return F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, as_of_date: Column
) -> DataFrame:
    """Left join each row to the version of its key valid on the row's ``as_of_date``. Versions must not overlap."""
    versions = enable_skew_join(versions, key).withColumnRenamed(key, "_key")
    return df.join(
        versions, (F.col(key) == F.col("_key")) & is_valid_on(as_of_date), "left"
    ).drop("_key")


def build_versions(observations: Timeline, tracked_cols: Sequence[str]) -> Timeline:
    """Build versions from observations with a ``valid_from``, dropping consecutive duplicates within each key."""
    state = F.struct(*tracked_cols)
    return _chain(
        observations.with_previous("_before", state).where(
            ~state.eqNullSafe(F.col("_before"))
        )
    )


def roll_back(history: DataFrame, as_of_date: date) -> DataFrame:
    """Roll the history back to the end of ``as_of_date``. ``reopened`` flags versions closed after that date."""
    reopened = F.coalesce(F.col("valid_to") > as_of_date, F.lit(False))
    return history.where(F.col("valid_from") <= as_of_date).withColumns(
        {
            "valid_to": F.when(~reopened, F.col("valid_to")),
            "is_current": reopened | F.col("is_current"),
            "reopened": reopened,
        }
    )


@dataclass(frozen=True)
class Scd2Spec:
    """An SCD2 table definition: its business key, version id column and the columns tracked for changes."""

    key: str
    version_id: str
    tracked: tuple[str, ...]

    @property
    def order(self) -> list[str]:
        """The columns that order versions within a key."""
        return ["valid_from", self.version_id]

    def bootstrap(self, df: DataFrame, effective_date: date) -> DataFrame:
        """Initialize a history with all rows current from ``effective_date``. Add a null key column if missing."""
        if self.key not in df.columns:
            df = df.withColumn(self.key, F.lit(None).cast("string"))
        validity = {
            "valid_from": F.lit(effective_date),
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
        return df.withColumns(validity)

    def keyed(self, history: DataFrame) -> DataFrame:
        """Return the versions with a non-null key."""
        return history.where(F.col(self.key).isNotNull())

    def timeline(self, history: DataFrame) -> Timeline:
        """Return an ordered timeline of the versions with a non-null key."""
        return Timeline.of(history, self.key, self.order)

    def numbered(self, history: DataFrame) -> DataFrame:
        """Add ``version_no``, a 1-based sequence number within each key."""
        numbered = (
            self.timeline(history).with_running_count("version_no", F.lit(True)).rows()
        )
        null_key_rows = history.where(F.col(self.key).isNull()).withColumn(
            "version_no", F.lit(1)
        )
        return union_by_name(
            numbered.withColumn("version_no", F.col("version_no").cast("int")),
            null_key_rows,
        )

    def current(self, history: DataFrame) -> DataFrame:
        """Return the current version of each key, based on the ``is_current`` flag."""
        return self._winners(history.where("is_current"))

    def about(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Filter the history to the keys in ``batch``. The history is not shuffled if Spark broadcasts those keys."""
        return lookup_join(
            history, batch.select(self.key).distinct(), self.key, "left_semi"
        )

    def current_among(self, history: DataFrame, subset: DataFrame) -> DataFrame:
        """Return the rows of `current` that are also in ``subset``. Optimized for a small or recent subset.

        Filtering first could return a version superseded by one outside the subset. Only a higher id takes precedence,
        so older versions are never shuffled, and only the key and id of newer versions are.
        """
        candidates = subset.where("is_current")
        version_id = F.col(self.version_id)
        is_recent = version_id >= candidates.agg(F.min(version_id)).scalar()
        recent = self.keyed(history).where(F.col("is_current") & is_recent)
        joined = lookup_join(
            candidates,
            recent.groupBy(self.key).agg(F.max(version_id).alias("_winner")),
            self.key,
        )
        return joined.where(
            F.col(self.key).isNull() | (version_id == F.col("_winner"))
        ).select(*history.columns)

    def as_of(self, history: DataFrame, as_of_date: date) -> DataFrame:
        """Return the version of each key valid on ``as_of_date``, based on its validity interval."""
        return self._winners(history.where(is_valid_on(as_of_date)))

    def changes_between(
        self, history: DataFrame, from_date: date, to_date: date
    ) -> DataFrame:
        """Return keys that differ between two dates, with ``change_kind`` and tracked ``before``/``after`` values."""
        versions = self.keyed(history).where(
            is_valid_on(from_date) | is_valid_on(to_date)
        )
        states = versions.groupBy(self.key).agg(
            self._winning_state(is_valid_on(from_date)).alias("before"),
            self._winning_state(is_valid_on(to_date)).alias("after"),
        )
        before, after = F.col("before"), F.col("after")
        change_kind = (
            F.when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise(CHANGED)
        )
        return states.where(~before.eqNullSafe(after)).withColumn(
            "change_kind", change_kind
        )

    def classify(
        self,
        history: DataFrame,
        changes: Timeline,
        offset_col: str | None = None,
        *,
        replayed_too: bool = True
    ) -> Timeline:
        """Add each change's ``outcome`` and its ``previous`` tracked values.

        Each change is compared with the preceding one in the batch, falling back to the stored current version, so
        A, B, A counts as three changes. ``offset_col`` is a column in both tables that increases in arrival order.
        A change at or below its key's high-water mark was already loaded, so it is marked as replayed and never used
        as a predecessor. If ``replayed_too`` is false, replayed changes are dropped before the rest are sorted.
        """
        stored_state = (
            self.keyed(history if offset_col else history.where("is_current"))
            .groupBy(self.key)
            .agg(
                self._winning_state(F.col("is_current")).alias("_stored"),
                *([F.max(offset_col).alias("_loaded_through")] if offset_col else []),
            )
        )
        is_replay = (
            F.coalesce(F.col(offset_col) <= F.col("_loaded_through"), F.lit(False))
            if offset_col
            else F.lit(False)
        )
        state = F.struct(*self.tracked)
        previous = F.col("previous")
        outcome = (
            F.when(is_replay, REPLAYED)
            .when(previous.isNull(), NEW)
            .when(previous.eqNullSafe(state), UNCHANGED)
        )
        return (
            changes.join(stored_state)
            .where(F.lit(replayed_too) | ~is_replay)
            .with_previous("previous", F.when(~is_replay, state))
            .with_column(
                "previous", F.when(~is_replay, F.coalesce(previous, "_stored"))
            )
            .with_column("outcome", outcome.otherwise(CHANGED))
        )

    def open_versions(
        self, history: DataFrame, changes: Timeline, offset_col: str | None = None
    ) -> DataFrame:
        """Build the versions to insert from ``changes``, which must have ``valid_from``. Ids are not yet assigned."""
        classified = self.classify(history, changes, offset_col, replayed_too=False)
        effective_changes = classified.where(F.col("outcome").isin(NEW, CHANGED))
        return (
            _chain(effective_changes)
            .rows()
            .drop("_stored", "_loaded_through", "previous", "outcome")
        )

    def superseded(self, history: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Return the stored versions that `close_versions` would close."""
        return lookup_join(
            history.where("is_current"),
            new_versions.select(self.key).distinct(),
            self.key,
            "left_semi",
        )

    def close_versions(self, history: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Return the history with current rows superseded by ``new_versions`` closed and flagged ``just_closed``."""
        close_dates = new_versions.groupBy(self.key).agg(
            F.min("valid_from").alias("_closed_on")
        )
        should_close = F.col("is_current") & F.col("_closed_on").isNotNull()
        # Already closed and null-key versions bypass the join to avoid shuffling them.
        skip_join = F.col("is_current").eqNullSafe(False) | F.col(self.key).isNull()
        updated = lookup_join(
            history.where(~skip_join), close_dates, self.key
        ).withColumns(
            {
                "valid_to": F.when(should_close, F.col("_closed_on")).otherwise(
                    F.col("valid_to")
                ),
                "is_current": F.col("is_current") & ~should_close,
                "just_closed": should_close,
            }
        )
        unchanged = history.where(skip_join).withColumn("just_closed", F.lit(False))
        return updated.select(*history.columns, "just_closed").unionByName(unchanged)

    def compact(self, history: DataFrame, offset_col: str) -> DataFrame:
        """Drop versions with empty intervals and merge contiguous versions with identical tracked values.

        A merged row takes its values from the first version, its end from the last, and the maximum ``offset_col``;
        ``merged_versions`` counts its source versions. Each key's last version retains the key's high-water mark so
        that `classify` can still detect replays.
        """
        valid_versions = history.where(has_valid_interval())
        start = F.struct(*self.tracked, F.col("valid_from").alias("day"))
        end = F.struct(*self.tracked, F.col("valid_to").alias("day"))
        grouped = (
            self.timeline(valid_versions)
            .join(
                self.keyed(history)
                .groupBy(self.key)
                .agg(F.max(offset_col).alias("_highest"))
            )
            .with_previous("_previous_end", end)
            .with_next("_next", F.col("valid_from"))
            .with_running_count("_chain", ~start.eqNullSafe(F.col("_previous_end")))
        )
        end_cols = ["valid_to", "is_current"]
        merged = (
            grouped.rows()
            .groupBy(self.key, "_chain")
            .agg(
                F.min_by(
                    F.struct(*history.drop(*end_cols, offset_col).columns),
                    sort_key(self.order),
                ).alias("_first"),
                F.max_by(F.struct(*end_cols), sort_key(self.order)).alias("_last"),
                F.max(
                    F.when(F.col("_next").isNull(), F.col("_highest")).otherwise(
                        F.col(offset_col)
                    )
                ).alias(offset_col),
                F.count("*").alias("merged_versions"),
            )
        )
        null_key_rows = valid_versions.where(F.col(self.key).isNull()).withColumn(
            "merged_versions", F.lit(1)
        )
        return null_key_rows.unionByName(
            merged.select("_first.*", "_last.*", offset_col, "merged_versions")
        )

    def audit(self, history: DataFrame) -> DataFrame:
        """Run integrity checks and return one row per version and ``problem``. Empty if the history is consistent."""
        versions = history.select(self.key, *self.order, "valid_to", "is_current")
        start, end, is_current, next_start = (
            F.col(name) for name in ("valid_from", "valid_to", "is_current", "_next")
        )
        ordered = (
            self.timeline(versions)
            .with_next("_next", start)
            .with_running_count("_currents", is_current)
        )
        null_key_rows = versions.where(F.col(self.key).isNull()).withColumn(
            "_currents", is_current.cast("bigint")
        )
        checks = {
            "reversed": end < start,
            "flag_mismatch": is_current == end.isNotNull(),
            "gap": end < next_start,
            "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
            "stale_current": is_current & next_start.isNotNull(),
            "no_current": next_start.isNull() & (F.col("_currents") == 0),
        }
        problem = F.explode(
            F.array(*(F.when(condition, name) for name, condition in checks.items()))
        )
        results = union_by_name(ordered.rows(), null_key_rows).select(
            self.version_id, problem.alias("problem"), self.key
        )
        return results.where(F.col("problem").isNotNull())

    def repair(self, history: DataFrame) -> DataFrame:
        """End each version at the start of the next and make each key's last current. ``repaired`` flags changed rows.

        ``valid_from`` is the source of truth because it is written once, whereas ``valid_to`` and ``is_current`` are
        modified by later loads and manual edits.
        """
        end_state = F.struct("valid_to", "is_current")
        versions = history.withColumn("_stored", end_state)
        null_key_rows = (
            versions.where(F.col(self.key).isNull())
            .drop("valid_to")
            .withColumn("is_current", F.lit(True))
        )
        rebuilt = union_by_name(_chain(self.timeline(versions)).rows(), null_key_rows)
        return rebuilt.select(
            *history.columns, (end_state != F.col("_stored")).alias("repaired")
        )

    def periods(
        self, history: DataFrame, end_date: date, columns: Sequence[str]
    ) -> DataFrame:
        """Return bounded, non-overlapping periods per key, equivalent to `as_of` for every day through ``end_date``.

        Only overlapping versions are exploded into daily rows. Versions with identical intervals are deduplicated
        first, so a hot key's window partition is bounded by the date range rather than the row count.
        """
        start = F.col("valid_from")
        end = F.col("valid_to")
        clipped = self.keyed(history).select(
            self.key,
            *self.order,
            F.least(end, F.lit(end_date + timedelta(1))).alias("valid_to"),
            *columns,
        )
        intervals = last_per_key(
            clipped.where(start < end),
            [self.key, "valid_from", "valid_to"],
            self.version_id,
        )
        window = Window.partitionBy(self.key).orderBy(start, end)
        max_prev_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals = intervals.withColumn(
            "_overlaps", (start < max_prev_end) | (end > F.lead(start).over(window))
        )
        overlaps = F.col("_overlaps")
        start_dates = F.when(overlaps, date_range(start, F.date_sub(end, 1))).otherwise(
            F.array(start)
        )
        exploded = intervals.withColumn("valid_from", F.explode(start_dates))
        exploded = exploded.withColumn(
            "valid_to", F.when(overlaps, F.date_add(start, 1)).otherwise(end)
        )
        return last_per_key(
            exploded.drop("_overlaps"), [self.key, "valid_from"], self.version_id
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        null_key_rows = versions.where(F.col(self.key).isNull())
        return last_per_key(
            self.keyed(versions), self.key, self.version_id
        ).unionByName(null_key_rows)

    def _winning_state(self, condition: Column) -> Column:
        return F.max_by(
            F.struct(*self.tracked), F.when(condition, F.col(self.version_id))
        )


def _chain(versions: Timeline) -> Timeline:
    return versions.with_next("valid_to", F.col("valid_from")).with_column(
        "is_current", F.col("valid_to").isNull()
    )
