"""First-occurrence detection for streaming keys, using Spark's state store.

This is a plain aggregation in update mode. There is no watermark, since late rows are always accepted, and
each batch reads and writes state only for its own keys. The aggregation emits a key's current state but not
its previous state, so we track the min and max timestamps of the batches containing the key: if both equal
the current batch timestamp, the key is new. Spark checkpoints the batch timestamp and reuses it on replay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns


def flag_first_occurrences(
    stream_df: DataFrame, keys: Sequence[str], **conditions: str
) -> DataFrame:
    """Return each batch's ``keys`` with one flag per condition, true if the key first satisfies it in this batch.

    Null is treated as a regular key value. The result must be written in update mode.
    """
    bound_exprs = {
        f"{agg_fn}_{name}": f"{agg_fn}(if({condition}, _batch, NULL))"
        for name, condition in conditions.items()
        for agg_fn in ("min", "max")
    }
    flag_exprs = {
        name: f"min_{name} <=> current_timestamp() AND max_{name} <=> min_{name}"
        for name in conditions
    }
    state_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*keys)
        .agg(*alias_columns(**bound_exprs))
    )
    return state_df.select(*keys, *alias_columns(**flag_exprs))
