"""Split records into accepted and quarantined sets in a single write.

Both sets are partitions of the same table, so the input is read once and committed atomically.
A failure cannot leave a record in neither set or in both.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

VERDICT = "verdict"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and quarantined records. Each input record appears in exactly one of the two."""

    accepted: DataFrame
    quarantined: DataFrame


@dataclass(frozen=True)
class QuarantineSplitter:
    """Quarantines records with a non-null ``reason``, keeping the given columns for each set."""

    accepted_columns: Sequence[str]
    quarantined_columns: Sequence[str]

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``verdict`` partition column and null out columns not kept for that verdict."""
        is_valid = col("reason").isNull()
        output_cols = {
            name: when(is_valid, col(name)) for name in self.accepted_columns
        }
        for name in self.quarantined_columns:
            output_cols[name] = (
                col(name) if name in output_cols else when(~is_valid, col(name))
            )
        return df.select(
            *(expr.alias(name) for name, expr in output_cols.items()),
            when(is_valid, _ACCEPTED).otherwise(_QUARANTINED).alias(VERDICT),
        )

    def separate(self, tagged_df: DataFrame) -> ValidationResult:
        """Split records by ``verdict``. Each resulting DataFrame reads only its own partition."""
        return ValidationResult(
            tagged_df.filter(col(VERDICT) == _ACCEPTED).select(*self.accepted_columns),
            tagged_df.filter(col(VERDICT) == _QUARANTINED).select(
                *self.quarantined_columns
            ),
        )
