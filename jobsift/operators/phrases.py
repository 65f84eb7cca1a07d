"""Match any number of phrases against tokenized texts using equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    size,
)

from jobsift.operators.joins import lookup_join
from jobsift.sources.scratch import stage_to_parquet


class PhraseFinder:
    """Match phrases, given as distinct ``tokens`` arrays with optional extra columns.

    The phrase table is broadcast if it is small and shuffled otherwise. It is staged once and can
    be reused across batches.
    """

    def __init__(self, phrases: DataFrame) -> None:
        lookup_columns = {
            "head": get("tokens", 0),
            "length": size("tokens"),
            "phrase": array_join("tokens", " "),
        }
        self._entries = stage_to_parquet(
            phrases.withColumns(lookup_columns).drop("tokens").filter("length > 0")
        )

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Find all phrase matches in ``tid, tokens`` rows, including overlapping ones.

        Returns ``tid``, the 0-based ``start`` token, ``length``, ``phrase`` and its extra columns.
        """
        max_length = self._entries.agg(F.max("length")).scalar()
        positions = texts.select(
            "tid", "tokens", posexplode_outer("tokens").alias("start", "head")
        ).withColumn("tokens", F.slice("tokens", col("start") + 1, max_length))
        # Only build n-grams whose first token and length match a known phrase.
        first_tokens = self._entries.select("head", "length").distinct()
        phrase = concat_ws(" ", F.slice("tokens", lit(1), col("length"))).alias(
            "phrase"
        )
        candidates = lookup_join(positions, first_tokens, ["head"], "tid").filter(
            "length <= size(tokens)"
        )
        return lookup_join(
            candidates.select("tid", "start", phrase), self._entries, ["phrase"], "tid"
        )
