"""A keyed, format-preserving permutation of symbol arrays, where each position has its own alphabet."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.llm.columns import let

ROUNDS = 10


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Encrypt an array of integers, each less than the radix at its position.

    Even and odd positions form the two halves of an alternating Feistel network. Each round adds offsets to one half,
    modulo its radices, derived from the SHA-256 of the key, the radices, the round index and the other half. Every
    round is invertible, so distinct inputs give distinct outputs, and the format is preserved.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(position: Column) -> Column:
            return position % 2 == round_index % 2

        inactive_half = F.filter(state, lambda _, position: ~is_active(position))
        digest = F.sha2(
            F.concat_ws(
                "|",
                key,
                _to_comma_separated(radices),
                round_index.cast("string"),
                _to_comma_separated(inactive_half),
            ),
            256,
        )

        def shift_symbol(seed: Column, symbol: Column, position: Column) -> Column:
            radix = F.get(radices, position)
            shifted = (symbol + F.pmod(F.xxhash64(seed, position), radix)) % radix
            return F.when(is_active(position), shifted.cast("int")).otherwise(symbol)

        return let(
            digest,
            lambda seed: F.transform(
                state, lambda symbol, position: shift_symbol(seed, symbol, position)
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols.cast("array<int>"), apply_round
    )


def _to_comma_separated(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
