"""Join per-key lookup data, such as a file's header or a delivery's outlier fences, to all rows with that key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from visitloom.functions.numbers import total
from visitloom.storage import checkpoint


class Lookup:
    """A checkpointed lookup table with one row per join key.

    The table is broadcast only if its measured size is within the session's broadcast threshold. Otherwise the join
    is salted to handle skew, since a single key may account for a large share of the rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.frame = checkpoint(df)
        self.keys = list(keys)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table's JSON-serialized size is within the broadcast threshold."""
        size_bytes = self.frame.agg(total(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        return size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def join(self, df: DataFrame, salt: str | None, how: str = "inner") -> DataFrame:
        """Join the lookup table to `df`.

        `salt` is a column of `df` that splits each key into bounded buckets, or None if rows per key are already bounded.
        """
        if self.is_small:
            return df.join(broadcast(self.frame), self.keys, how)
        if salt is None:
            return df.join(self.frame.hint("merge"), self.keys, how)
        salted_lookup_df = (
            df.select(*self.keys, salt)
            .distinct()
            .join(self.frame.hint("merge"), self.keys)
        )
        return df.join(salted_lookup_df.hint("merge"), [*self.keys, salt], how)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
