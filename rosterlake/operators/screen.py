"""A bounded-size Bloom filter for pre-filtering rows by key without shuffling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column, alias_columns

# Maximum number of 64-bit words to broadcast. The false positive rate is about 3% at four million keys.
_WORDS = 2**19
# Each key sets four bits in one word. The low hash bits select the word, and the high bits the positions in it.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52, 58)
)


def _with_key_hash(rows: DataFrame, *keys: Expression) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*map(as_column, keys))).withColumn(
        "_word", F.pmod("_hash", _WORDS)
    )


class KeyBloomFilter:
    """Bloom filter over ``keys_df``, with no false negatives and a false positive rate that grows with the key count.

    Rows with the same key get the same result. Probe keys must match the types of ``keys_df``; null matches null.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._words = (
            _with_key_hash(keys_df, *keys_df.columns)
            .groupBy("_word")
            .agg(*alias_columns(_set=f"bit_or({_BIT_MASK_SQL})"))
        )

    def passed(self, rows: DataFrame, *keys: Expression) -> DataFrame:
        """Return the ``rows`` whose key might be in the filter."""
        return self._side(rows, True, *keys)

    def stopped(self, rows: DataFrame, *keys: Expression) -> DataFrame:
        """Return the ``rows`` whose key is definitely not in the filter."""
        return self._side(rows, False, *keys)

    def _side(
        self, rows: DataFrame, keep_matches: bool, *keys: Expression
    ) -> DataFrame:
        probed = _with_key_hash(rows, *keys).join(
            F.broadcast(self._words), "_word", "left"
        )
        return probed.filter(
            f"((({_BIT_MASK_SQL}) & ~coalesce(_set, 0L)) = 0) = {keep_matches}"
        ).select(rows.columns)
