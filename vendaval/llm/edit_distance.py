"""Spark SQL expressions that check whether two strings are within a given edit distance.

Levenshtein distance takes quadratic time, so cheaper bounds are checked first. Any alignment of the two strings gives
an upper bound, and the distance between their prefixes or suffixes gives a lower bound. The result is exact.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.llm.columns import let, positions

# Returns the edit distance between two strings, or -1 if it exceeds the limit.
DistanceFunction = Callable[[Column, Column, Column], Column]

# Strings up to this length skip the bounds and are compared directly.
_SHORT_TEXT_LENGTH = 96
# Length of an alignment anchor and minimum look-ahead when searching for it, both in bytes.
_ANCHOR, _LOOK_AHEAD = 6, 16
# Segment sizes, in words, to try before falling back to a full comparison.
_SEGMENT_WORD_COUNTS = (16, 64, 256)
# With fewer segments than this, a segmented comparison costs about as much as a full one.
_MIN_SEGMENTS = 8
# Unrelated prose averages fewer characters per edit than this.
_CHARS_PER_EDIT = 1.5


def plain_distance(one: Column, other: Column, limit: Column) -> Column:
    """Compute the edit distance with Spark's ``levenshtein``, which re-decodes one string per character of the other."""
    return F.call_function("levenshtein", one, other, limit)


def banded_distance(one: Column, other: Column, limit: Column) -> Column:
    """Compute the edit distance with the faster Commons Lang implementation bundled with Spark.

    It counts UTF-16 code units, so surrogate pairs fall back to `plain_distance`. Spark rejects it in join conditions.
    """
    combined = F.concat(one, other)
    method = F.lit("org.apache.commons.lang3.StringUtils"), F.lit(
        "getLevenshteinDistance"
    )
    has_no_surrogates = F.length(F.encode(combined, "UTF-16BE")) == 2 * F.length(
        combined
    )
    banded = F.java_method(*method, one, other, limit).cast("int")
    return F.when(has_no_surrogates, banded).otherwise(
        plain_distance(one, other, limit)
    )


def is_within_edit_distance(
    one: Column,
    other: Column,
    max_edits: Column,
    distance_fn: DistanceFunction = banded_distance,
) -> Column:
    """Check whether two strings differ by at most ``max_edits`` character insertions, deletions and substitutions."""
    max_length = F.greatest(F.length(one), F.length(other))

    def is_within_limit(limit: Column) -> Column:
        def passes_lower_bound(affix_fn: Callable[[Column, Column], Column]) -> Column:
            # Trimming the same number of characters from the same end of both strings never increases the distance.
            trim_length = max_length - (limit * _CHARS_PER_EDIT).cast("int")
            return (
                distance_fn(
                    *(
                        affix_fn(text, F.length(text) - trim_length)
                        for text in (one, other)
                    ),
                    limit
                )
                >= 0
            )

        full_check = distance_fn(one, other, limit) >= 0
        upper_bound_check = (
            _edits_between_anchors(one, other, limit) <= limit
        ) | _is_within_segmented_distance(one, other, limit, distance_fn)
        return F.when(max_length <= _SHORT_TEXT_LENGTH, full_check).otherwise(
            upper_bound_check
            | (passes_lower_bound(F.left) & passes_lower_bound(F.right) & full_check)
        )

    return (F.abs(F.length(one) - F.length(other)) <= max_edits) & let(
        max_edits.cast("int"), is_within_limit
    )


def _edits_between_anchors(one: Column, other: Column, limit: Column) -> Column:
    """Compute an upper bound on the edit distance by matching common substrings in order and rewriting the gaps.

    Gaps are measured in bytes, which never undercounts characters. Matching stops once the cost exceeds ``limit``.
    """

    def make_state(
        left_pos: Column | int, right_pos: Column | int, edits: Column | int
    ) -> Column:
        return F.struct(
            F.lit(left_pos).alias("own"),
            F.lit(right_pos).alias("theirs"),
            F.lit(edits).alias("edits"),
        )

    def align(pair: Column) -> Column:
        def match_anchor(state: Column, start: Column) -> Column:
            def advance_past_anchor(skipped_bytes: Column) -> Column:
                edits = state["edits"] + F.greatest(gap, skipped_bytes)
                return make_state(
                    start + _ANCHOR, state["theirs"] + skipped_bytes + _ANCHOR, edits
                )

            gap = start - state["own"]
            anchor = F.substring(pair[0], start, _ANCHOR)
            search_window = F.substring(
                pair[1], state["theirs"], 2 * gap + (_LOOK_AHEAD + _ANCHOR)
            ).cast("string")
            before_anchor = F.call_function(
                "substring_index", search_window, anchor.cast("string"), F.lit(1)
            )
            return (
                F.when(state["edits"] + gap > limit, state)
                .when(
                    anchor == F.substring(pair[1], state["theirs"], _ANCHOR),
                    advance_past_anchor(F.lit(0)),
                )
                .when(
                    F.contains(search_window, anchor.cast("string")),
                    advance_past_anchor(F.octet_length(before_anchor)),
                )
                .otherwise(state)
            )

        def add_trailing_edits(state: Column) -> Column:
            return (
                state["edits"]
                + F.greatest(
                    F.length(pair[0]) - state["own"],
                    F.length(pair[1]) - state["theirs"],
                )
                + 1
            )

        last_start = F.length(pair[0]) - _ANCHOR + 1
        anchor_starts = F.when(
            last_start > 0, F.sequence(F.lit(1), last_start, F.lit(_ANCHOR))
        ).otherwise(F.array())
        return F.aggregate(
            anchor_starts, make_state(1, 1, 0), match_anchor, add_trailing_edits
        )

    return let(F.array(one.cast("binary"), other.cast("binary")), align)


def _is_within_segmented_distance(
    one: Column, other: Column, limit: Column, distance_fn: DistanceFunction
) -> Column:
    """Check in linear time whether the per-segment edit distances of two long strings sum to at most ``limit``."""

    def compare_segments(word_arrays: Column) -> Column:
        def sum_distances(num_segments: Column) -> Column:
            def add_segment_distance(acc: Column, index: Column) -> Column:
                def compute_distance(pair: Column) -> Column:
                    return F.when(pair[0] == pair[1], 0).otherwise(
                        distance_fn(pair[0], pair[1], limit - acc)
                    )

                edits = let(
                    F.transform(
                        word_arrays,
                        lambda words: _get_segment(words, index, num_segments),
                    ),
                    compute_distance,
                )
                return F.when(
                    acc.isNotNull(),
                    let(edits, lambda count: F.when(count >= 0, acc + count)),
                )

            return F.aggregate(positions(num_segments), F.lit(0), add_segment_distance)

        min_word_count = F.least(F.size(word_arrays[0]), F.size(word_arrays[1]))
        segment_counts = F.array(
            *(
                F.ceil(min_word_count / size).cast("int")
                for size in _SEGMENT_WORD_COUNTS
            )
        )
        return F.exists(
            segment_counts,
            lambda num_segments: (num_segments >= _MIN_SEGMENTS)
            & sum_distances(num_segments).isNotNull(),
        )

    return let(F.array(F.split(one, " "), F.split(other, " ")), compare_segments)


def _get_segment(words: Column, index: Column, num_segments: Column) -> Column:
    start, end = (
        F.floor(F.size(words).cast("bigint") * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    return F.array_join(F.slice(words, start + 1, end - start), " ")
