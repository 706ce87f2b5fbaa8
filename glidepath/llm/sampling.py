"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_LABELS = 128

# The prefilter oversamples by this factor so that the exact per-label limit is rarely left with too few rows.
_OVERSAMPLING_FACTOR = 2


def sample_per_label(df: DataFrame, max_per_label: int) -> tuple[list[str], DataFrame]:
    """Return the sorted `label` values and a hash-based sample of up to `max_per_label` distinct rows for each.

    Rows are prefiltered at the scan to reduce the shuffle. Raises `ValueError` for more than `MAX_LABELS` labels.
    """
    if max_per_label < 1:
        raise ValueError("a sample needs at least one row")
    labelled = df.where("label IS NOT NULL")
    counts = dict(labelled.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    if not counts:
        return [], labelled
    label_row_count = F.create_map(
        *(F.lit(value) for entry in counts.items() for value in entry)
    )[F.col("label")]
    row_hash = F.xxhash64(*df.columns)
    sample = (
        labelled.where(
            F.pmod(row_hash, label_row_count) < _OVERSAMPLING_FACTOR * max_per_label
        )
        .distinct()
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("label").orderBy(row_hash))
        )
        .where(F.col("_rank") <= max_per_label)
        .drop("_rank")
    )
    return sorted(counts), sample
