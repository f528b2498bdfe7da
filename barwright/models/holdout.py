"""Time-based holdout evaluation. To avoid leakage, train only on labels known before a cutoff."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.functions.times import timestamp_literal
from barwright.workspace import materialize


@dataclass(frozen=True)
class HoldoutResult:
    """Scored holdout rows, with the mean loss of the model and of a naive baseline."""

    scored: DataFrame = field(repr=False)
    rows: int
    model_loss: float | None
    baseline_loss: float | None


def split_at_cutoff(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train (``known_at < cutoff``) and test (``timestamp >= cutoff``) sets.

    Examples that span the cutoff are excluded from both.
    """
    examples = materialize(examples)
    cutoff_ts = timestamp_literal(cutoff)
    return examples.where(col("known_at") < cutoff_ts), examples.where(
        col("timestamp") >= cutoff_ts
    )
