"""Per-document sums of values that are computed once per distinct term.

This joins each document's term frequencies with a lexicon that grows with the corpus. Term
frequencies are heavily skewed, so the join is split into two equivalent paths: a bounded number of
the most frequent terms are shipped to tasks for a map-side lookup, and the rest go through a
shuffle join with the lexicon, where none of them is a hot key.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.text import blocks, sanitize_text
from ledgermill.sources.scratch import Scratch

MAX_FREQUENT_TERMS = 200_000

_MAX_FREQUENT_TERM_BYTES = 64
_BLOCK_BYTES = 1 << 22

# Tokenizes a block of texts into one list of terms per text.
Splitter = Callable[[pa.Array], pa.ListArray]
# Computes additional feature columns from a block of texts and their terms.
FeatureExtractor = Callable[[pa.Array, pa.ListArray], dict[str, np.ndarray]]


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``term`` in the corpus with its ``count``."""
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_terms, split), "term string, count bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def collect_frequent_terms(lexicon: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the lexicon's most frequent terms, skipping those over 64 bytes.

    Terms with the same count are either all included or all excluded. The cutoff comes from a small
    histogram of counts, which avoids sorting the lexicon.
    """
    short_terms = lexicon.where(F.octet_length("term") <= _MAX_FREQUENT_TERM_BYTES)
    histogram = short_terms.groupBy("count").agg(F.count("*").alias("terms"))
    top_bins = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    included_counts = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["terms"].to_numpy()) <= limit
    ]
    frequent = (
        short_terms.where(F.col("count") >= int(included_counts[-1]))
        if len(included_counts)
        else short_terms.limit(0)
    )
    return frequent.toArrow().sort_by([("count", "descending"), ("term", "ascending")])


def sum_term_values(
    docs: DataFrame,
    split: Splitter,
    lexicon: DataFrame,
    describe: FeatureExtractor,
    feature_schema: str,
    scratch: Scratch,
    max_frequent_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Sum the lexicon's value columns over each document's terms.

    Returns one row per input row, with ``doc_id``, the columns in ``feature_schema`` and the sums.
    Value columns are all lexicon columns except ``term`` and ``count``. Terms missing from the
    lexicon contribute 0. Rows with a null or duplicate ``doc_id`` are not merged.
    """
    value_schema = lexicon.drop("term", "count").schema
    frequent = collect_frequent_terms(lexicon, max_frequent_terms).drop_columns("count")
    schema = f"doc_id bigint, {feature_schema}, {value_schema.toDDL()}, rare array<struct<term: string, n: bigint>>"
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    frequent_sums = texts.mapInArrow(
        partial(_sum_frequent_terms, split, describe, frequent), schema
    )
    keyed_docs = scratch.stage(
        frequent_sums.withColumn("row_key", F.monotonically_increasing_id())
    )

    rare_sums = (
        keyed_docs.select("row_key", F.inline("rare"))
        .join(lexicon, "term")
        .groupBy("row_key")
        .agg(
            *(
                F.sum(F.col("n") * F.col(name)).alias(f"rare_{name}")
                for name in value_schema.names
            )
        )
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in value_schema.names
    }
    joined = (
        keyed_docs.drop("rare").join(rare_sums, "row_key", "left").withColumns(totals)
    )
    return joined.select(*frequent_sums.drop("rare").columns)


def _count_partition_terms(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _BLOCK_BYTES):
        counts = split(block["text"]).flatten().value_counts()
        yield pa.record_batch(counts.flatten(), names=["term", "count"])


def _sum_frequent_terms(
    split: Splitter,
    describe: FeatureExtractor,
    frequent: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the values of each document's frequent terms, and emit its rare terms with their counts."""
    missing_idx = frequent.num_rows
    value_columns = frequent.drop_columns("term").column_names
    values_by_column = {name: np.append(frequent[name], 0) for name in value_columns}
    for block in blocks(batches, _BLOCK_BYTES):
        term_lists = split(block["text"])
        terms, bounds = term_lists.flatten(), arrays.list_bounds(term_lists)
        lookup_idx = (
            pc.index_in(terms, frequent["term"]).fill_null(missing_idx).to_numpy()
        )
        sums = {
            name: arrays.segment_sums(values[lookup_idx], bounds)
            for name, values in values_by_column.items()
        }
        rare_counts = (
            pa.table({"row": arrays.owners(bounds), "term": terms})
            .filter(lookup_idx == missing_idx)
            .group_by(["row", "term"], use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by("row")
        )
        rare_term_lists = arrays.to_list_array(
            arrays.to_struct_array(
                term=rare_counts["term"].combine_chunks(),
                n=rare_counts["count_all"].combine_chunks(),
            ),
            np.searchsorted(rare_counts["row"].to_numpy(), np.arange(len(bounds))),
        )
        features = describe(block["text"], term_lists)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], **features, **sums, "rare": rare_term_lists}
        )
