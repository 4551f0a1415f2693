"""Near-duplicate clustering: connected components of MinHash links verified by exact similarity.

Documents with identical words are first deduplicated to one representative. Representatives become
candidates if they share enough LSH band keys, and ``near_links`` compares the candidates without
enumerating all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import near_links
from ledgermill.llm.minhash import MinHash
from ledgermill.llm.selection import exclude_ids
from ledgermill.llm.text import sanitize_text
from ledgermill.operators.components import with_components
from ledgermill.relational import (
    first_per_key,
    alias_columns,
    prefilter_by_keys,
    skew_safe_join,
    union_by_name,
)
from ledgermill.sources.scratch import Scratch

_LINKS_PER_TASK = 200_000
_ROW_KEY = ["doc_id", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    minhash: MinHash = MinHash(),
    cell_shingles: int = near_links.CELL_SHINGLES,
) -> DataFrame:
    """Return one row per input row: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document
    with that id. A text without words matches nothing. Rows that share an id are treated as one
    document, represented by the text with the most shingles. A row with a null id is excluded from
    clustering: it has no component and is kept. A task holds all the shingles of a text in memory,
    regardless of its length. Empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as work:
        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        )
        with_sketch = texts.withColumn("sketch", minhash.sketch("text"))
        sketches = work.stage(with_sketch.select(*_ROW_KEY, "sketch.*"))
        representatives = work.stage(_find_representatives(sketches))
        unique_sketches = sketches.join(
            representatives.where("doc_id = stand_in"), _ROW_KEY, "left_semi"
        )
        candidates = _find_candidates(unique_sketches, texts, minhash, work)

        assignments = near_links.assign_candidates(
            candidates, minhash, cell_shingles, work
        )
        comparisons = near_links.plan_comparisons(
            candidates, assignments, cell_shingles, work
        )
        cross_group_links = near_links.links_between_groups(
            candidates, comparisons, minhash
        )
        links = union_by_name(
            cross_group_links,
            assignments.selectExpr("doc_id AS node", "group AS neighbour"),
        )
        clustered = with_components(
            assignments.select("doc_id"), "doc_id", links, work, _LINKS_PER_TASK
        )
        component_ids = clustered.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labels = skew_safe_join(clustered, component_ids, ["component"])

        representative_labels = labels.withColumnRenamed("doc_id", "stand_in")
        components = representatives.drop("text_hash").join(
            representative_labels, "stand_in", "left"
        )
        component = F.coalesce("component_id", "stand_in", "doc_id")
        cluster_cols = alias_columns(
            component_id=component, kept=F.col("doc_id").eqNullSafe(component)
        )
        result = sketches.join(components, "doc_id", "left")
        return scratch.stage(result.select("doc_id", "n_shingles", *cluster_cols))


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marked as kept, with all their columns."""
    return exclude_ids(docs, clusters.where(~F.col("kept")))


def _find_representatives(sketches: DataFrame) -> DataFrame:
    """Map each document that has words to the smallest ``doc_id`` with identical words."""
    non_empty = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").drop(
        "bands", "bits"
    )
    documents = first_per_key(
        non_empty, ["doc_id"], [F.desc("n_shingles"), "text_hash"]
    )
    min_ids = documents.groupBy("digest").agg(F.min("doc_id").alias("stand_in"))
    return skew_safe_join(documents, min_ids, ["digest"]).select(*_ROW_KEY, "stand_in")


def _find_candidates(
    unique_sketches: DataFrame, texts: DataFrame, minhash: MinHash, work: Scratch
) -> DataFrame:
    """Return documents that share enough LSH ``buckets`` to match, with their signatures and texts."""
    bucket_members = unique_sketches.select(
        "doc_id", F.explode("bands").alias("bucket")
    )
    bucket_sizes = bucket_members.groupBy("bucket").count().where("count > 1")
    agg_exprs = alias_columns(
        buckets=F.collect_set("bucket"), centrality=F.sum("count")
    )
    shared_buckets = (
        skew_safe_join(bucket_members, bucket_sizes, ["bucket"])
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )
    candidates = work.stage(
        shared_buckets.where(F.size("buckets") >= minhash.least_bands)
    )

    with_signatures = candidates.join(unique_sketches.drop("bands", "digest"), "doc_id")
    with_texts = with_signatures.join(
        prefilter_by_keys(texts, candidates, ["doc_id"]).dropDuplicates(_ROW_KEY),
        _ROW_KEY,
    )
    return work.stage(
        with_texts.dropDuplicates(_ROW_KEY).withColumn("text", sanitize_text())
    )
