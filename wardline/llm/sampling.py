"""Deterministic, size-bounded training samples, independent of partitioning and row order."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 256

_HASH_RANGE = 1 << 40


def sample_balanced_classes(df: DataFrame, max_per_class: int) -> DataFrame:
    """Sample up to `max_per_class` rows per non-null `label`, taking the lowest `doc_id` hashes.

    The sample is applied as a filter, so the rows are not shuffled. Finding the hash thresholds
    collects only about 25% more hashes than the requested sample size. Raises `ValueError` for more
    than `MAX_CLASSES` labels, which bounds the size of the sample and any model trained on it.
    """
    labelled = df.where("label IS NOT NULL")
    class_counts = labelled.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} different labels")
    if not class_counts:
        return labelled

    doc_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
    thresholds = {
        label: int(_HASH_RANGE * (1.25 * max_per_class + 16) / size)
        for label, size in class_counts
    }
    hash_counts = (
        labelled.where(doc_hash < _lookup_by_label(thresholds))
        .groupBy(doc_hash, "label")
        .count()
        .collect()
    )
    cumulative_counts = Counter()
    for hash_value, label, count in sorted(hash_counts):
        cumulative_counts[label] += count
        if cumulative_counts[label] > max_per_class:
            thresholds[label] = min(thresholds[label], hash_value)
    return labelled.where(doc_hash < _lookup_by_label(thresholds))


def _lookup_by_label(mapping: Mapping) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("label")
    ]
