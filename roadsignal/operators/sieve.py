"""Bloom filtering to avoid shuffling all rows when only a few can match."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadsignal.functions.sql import aliased_columns
from roadsignal.runtime import materialize

# The filter has at most 2 ** 18 64-bit words regardless of input size, which bounds the broadcast size.
_WORD_BITS = 18


def digest_expr(exprs: Iterable[str]) -> str:
    return f"xxhash64({', '.join(exprs)})"


def _word(digest: str) -> str:
    return f"shiftrightunsigned({digest}, {64 - _WORD_BITS})"


def _bit_mask(digest: str) -> str:
    return f"shiftleft(1L, int({digest} & 63))"


@dataclass(frozen=True)
class BloomFilter:
    """A bitmap of 64-bit digests. It has no false negatives, and its false positive rate grows as it fills."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, digest: str) -> BloomFilter:
        return cls(
            materialize(
                df.groupBy(*aliased_columns(_word=_word(digest))).agg(
                    *aliased_columns(_bits=f"bit_or({_bit_mask(digest)})")
                )
            )
        )

    def split(self, df: DataFrame, digest: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``digest`` may be in the filter and rows where it is definitely absent."""
        joined_df = df.join(
            broadcast(self.words), expr(f"_word = {_word(digest)}"), "left"
        )
        might_contain = expr(f"(coalesce(_bits, 0) & {_bit_mask(digest)}) != 0")
        return joined_df.where(might_contain).drop("_word", "_bits"), joined_df.where(
            ~might_contain
        ).drop("_word", "_bits")
