"""Leave most rows of a large table behind before a join on their ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialforge.llm.text_columns import arrow_column

# The filter has this size whatever the number of ids: 4 MB. Where it fills up it lets more rows through.
BITS, BITMAP_BITS = 1 << 25, 32768


def with_likely_ids(rows: DataFrame, ids: DataFrame, name: str = "doc_id") -> DataFrame:
    """The rows whose id is in `ids`, and a few others: what is left for an exact join to shuffle."""
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    set_bits = ids.select(slot(F.col(name)).alias("slot")).groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias("map")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits")
    )
    table = np.zeros((BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in set_bits.collect():
        table[row["map"]] = np.frombuffer(row.bits, np.uint8)
    table = table.reshape(-1)

    def likely(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy(zero_copy_only=False)
        return pa.array((table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1)

    return rows.filter(arrow_column(slot(F.col(name)), lambda: likely, "boolean"))
