"""A keyed permutation of mixed-radix symbol sequences, as a column expression.

This is an alternating Feistel network: rounds alternate between shifting the even and the odd
positions, each modulo its own radix, by a keyed SHA-256 digest of the other half. Every round is
invertible, so the result is a bijection on sequences with those radices and needs no cycle walking.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailgrid.llm.expressions import let

ROUNDS = 10


def make_symbol(value: Column, radix: Column | int) -> Column:
    """Build the struct for one symbol of a sequence. `value` must be less than `radix`."""
    return F.struct(
        value.cast("long").alias("value"), F.lit(radix).cast("long").alias("radix")
    )


@dataclass(frozen=True)
class FeistelCipher:
    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, tweak: Column) -> Column:
        """Map an array of `make_symbol` structs to new values. `tweak` selects the permutation."""

        def run_rounds(inputs: Column) -> Column:
            radices = inputs["symbols"]["radix"]

            def apply_round(values: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    values, lambda _, index: (index + round_index) % 2 == 1
                )
                state = radices.cast("string"), fixed_half.cast("string")
                message = F.concat_ws(
                    "|", F.lit(self.key), inputs["tweak"], round_index, *state
                )

                def shift_value(digest: Column, value: Column, index: Column) -> Column:
                    shift = F.pmod(F.xxhash64(digest, index), radices[index])
                    shifted = F.pmod(
                        value - shift if self.inverse else value + shift, radices[index]
                    )
                    return F.when((index + round_index) % 2 == 0, shifted).otherwise(
                        value
                    )

                return let(
                    F.sha2(message, 256),
                    lambda digest: F.transform(
                        values, lambda v, i: shift_value(digest, v, i)
                    ),
                )

            round_indices = sorted(range(ROUNDS), reverse=self.inverse)
            return F.aggregate(
                F.lit(round_indices), inputs["symbols"]["value"], apply_round
            )

        return let(F.struct(symbols.alias("symbols"), tweak.alias("tweak")), run_rounds)
