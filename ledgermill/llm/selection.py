"""Helpers for selecting documents by id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_NUMBERS = 1_000_000


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 1, F.lit(False)
    )


def exclude_ids(
    docs: DataFrame, excluded: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows whose numeric key is not in ``excluded``, using a null-safe anti join.

    The keys are counted eagerly and broadcast if there are few enough, to avoid shuffling the texts.
    """
    ids = excluded.select(*(F.col(name).alias(f"dropped_{name}") for name in key_cols))
    if ids.count() * len(key_cols) <= MAX_BROADCAST_NUMBERS:
        ids = F.broadcast(ids)
    join_condition = [
        docs[name].eqNullSafe(ids[f"dropped_{name}"]) for name in key_cols
    ]
    return docs.join(ids, join_condition, "left_anti")
