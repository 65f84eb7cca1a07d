"""Scopes that isolate the rows of different tenants and imports within a shared table."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, sha2, substring

SCOPE_COLUMNS = ("namespace", "ancestor")
_KEY_HEX_DIGITS = 32


@dataclass(frozen=True)
class Scope:
    """A namespace and an ancestor within it. Both match exactly; ``None`` means no ancestor."""

    namespace: str = ""
    ancestor: str | None = "root"

    def contains_row(self) -> Column:
        """Return a predicate for rows whose ``namespace`` and ``ancestor`` match this scope."""
        return (col("namespace") == self.namespace) & col("ancestor").eqNullSafe(
            self.ancestor
        )

    def literals(self) -> tuple[Column, Column]:
        """Return the namespace and ancestor as string literal columns."""
        return lit(self.namespace), lit(self.ancestor).cast("string")

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the ``namespace`` and ``ancestor`` columns to this scope's values."""
        return df.withColumns(dict(zip(SCOPE_COLUMNS, self.literals())))

    def record_key(self, table: str, *id_columns: Column) -> Column:
        """Build a deterministic 128-bit hash key from the scope, table name and ID columns."""
        prefix = lit(json.dumps([self.namespace, self.ancestor, table]))
        key_parts = (column.cast("string") for column in id_columns)
        return substring(
            sha2(concat_ws("/", prefix, *key_parts), 256), 1, _KEY_HEX_DIGITS
        )


ROOT_SCOPE = Scope()
