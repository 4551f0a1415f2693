"""Find enough verified links between MinHash candidates to determine their connected components.

Candidates share LSH *buckets* (band keys). The pairs within a bucket are never enumerated:

1. Each candidate is compared with its *hub*, the most central document in any of its buckets, and
   joins the hub's *group* if they match. This takes linear time and resolves most duplicates. A
   hub's candidates are salted into *cells*, with the hub replicated to each, to avoid hot keys.
2. Only members of buckets that contain multiple groups continue. Shingles unique to a document
   limit its *reach*, the size of the largest shingle set that it could still match. This size
   filter prunes most texts that only share a long passage.
3. A large set of candidates that do not match their hub, such as the duplicates of a second
   edition, is assigned new hubs.
4. In each bucket, members outside the most central document's group *probe* the hubs of all the
   other members, so no link that would merge two components is missed.
5. A hub's candidates (the build side) are binned by size (the ``shelf`` column), and probes skip
   bins that are out of reach. Each bin is split into cells and its probes into *batches*, both of
   bounded size.

Every comparison first estimates the similarity from the b-bit signatures alone. Texts are joined
only for rows that pass this prefilter, and each link is verified on the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.minhash import MinHash
from ledgermill.llm.text import blocks, build_shingle_set
from ledgermill.relational import alias_columns, record, skew_safe_join, union_by_name
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import map_batches

CELL_SHINGLES = 200_000

# Fixed cost per document, added to its shingle count to bound the number of documents per cell.
_DOCUMENT_OVERHEAD_SHINGLES = 200
# Shingle counts within a size bin differ by less than this factor.
_SIZE_BIN_RATIO = 1.03
# Small workloads are split more finely to keep all tasks busy, up to this many parts per cell.
_MAX_SPLIT_FACTOR = 16
_SIZE_BIN_KEY = ["hub", "shelf"]
_HUB_CELL_KEY = ["hub", "cell"]
_COMPARISON_KEY = [*_SIZE_BIN_KEY, "cell", "batch"]
_ASSIGNMENT_SCHEMA = (
    "doc_id bigint, n_shingles bigint, reach bigint, hub bigint, group bigint"
)


def assign_candidates(
    candidates: DataFrame, minhash: MinHash, cell_shingles: int, work: Scratch
) -> DataFrame:
    """Assign each candidate a ``hub``, ``group`` and ``reach`` (null if it needs no more links).

    The group is the hub's id if the two match, otherwise the candidate's own id. Unmatched
    candidates whose reach is at least their own size are reassigned if together they exceed one
    cell and make up at most 90% of the hub's candidates, so the rounds shrink geometrically.
    """
    is_retryable = F.expr("group != hub AND reach IS NOT NULL AND reach >= n_shingles")
    agg_exprs = alias_columns(
        crowd=F.sum(F.when(is_retryable, _estimate_cost())),
        share=F.avg(is_retryable.cast("int")),
    )
    initial_reach = minhash.largest_partner(F.col("n_shingles"), F.col("n_shingles"))
    first_pass = _join_hubs(
        candidates.withColumn("reach", initial_reach), minhash, cell_shingles, work
    )
    unresolved_ids = work.stage(
        _find_multi_group_members(candidates, first_pass).select("doc_id").distinct()
    )
    reaches = _reaches(candidates.join(unresolved_ids, "doc_id"), minhash)
    finalized = []
    assignments = work.stage(first_pass.drop("reach").join(reaches, "doc_id", "left"))
    while True:
        hub_stats = assignments.groupBy("hub").agg(*agg_exprs)
        overloaded_hubs = hub_stats.where(
            (F.col("crowd") > cell_shingles) & (F.col("share") <= 0.9)
        )
        if not overloaded_hubs.count():
            return union_by_name(*finalized, assignments)
        with_hub_stats = skew_safe_join(assignments, overloaded_hubs, ["hub"], "left")
        should_retry = (is_retryable & F.isnotnull("crowd")).alias("again")
        flagged = work.stage(with_hub_stats.select(*assignments.columns, should_retry))
        finalized.append(flagged.where("NOT again").drop("again"))
        retry_candidates = candidates.join(
            flagged.where("again").select("doc_id", "reach"), "doc_id"
        )
        assignments = _join_hubs(retry_candidates, minhash, cell_shingles, work)


def screen_hubs(
    candidates: DataFrame, minhash: MinHash, cell_shingles: int, work: Scratch
) -> DataFrame:
    """Assign each candidate a ``hub`` and ``cell``, and set ``is_likely`` if it passes the prefilter.

    A matching candidate adds at least ``least_bands`` to its hub's centrality, so each row can
    derive the number of cells its hub needs without a shuffle keyed on the hub alone.
    """
    members = _explode_buckets(candidates, "n_shingles")
    bucket_centres = members.groupBy("bucket").agg(F.max("standing").alias("centre"))
    hub_options = skew_safe_join(members, bucket_centres, ["bucket"])
    best_hubs = hub_options.groupBy("doc_id").agg(F.max("centre").alias("centre"))
    hub_cost = (
        F.col("centre.centrality")
        / minhash.least_bands
        * _estimate_cost("centre.n_shingles")
    )
    cell_key_cols = alias_columns(
        hub=F.col("centre.doc_id"),
        cell=_hash_partition_id(F.ceil(hub_cost / cell_shingles)),
    )
    doc_cols = ["doc_id", "n_shingles", "reach"]
    salted = work.stage(
        candidates.join(best_hubs, "doc_id").select(*doc_cols, "bits", *cell_key_cols)
    )

    hub_signatures = candidates.selectExpr(
        "doc_id AS hub", "bits AS hub_bits", "n_shingles AS hub_size"
    )
    pairs = salted.join(
        salted.select(_HUB_CELL_KEY).distinct().join(hub_signatures, "hub"),
        _HUB_CELL_KEY,
    )
    in_reach = F.expr("hub != doc_id AND hub_size <= reach")
    is_likely = in_reach & minhash.resembles(F.col("bits"), F.col("hub_bits"))
    return work.stage(
        pairs.select(*doc_cols, *_HUB_CELL_KEY, is_likely.alias("is_likely"))
    )


def plan_comparisons(
    candidates: DataFrame, assignments: DataFrame, cell_shingles: int, work: Scratch
) -> DataFrame:
    """Return the build and probe rows of each probed size bin, with its cell and batch counts.

    ``visits`` is true for probe rows.
    """
    assignments = assignments.where("reach IS NOT NULL")
    multi_group_members = work.stage(_find_multi_group_members(candidates, assignments))
    size_class = F.floor(F.log(_SIZE_BIN_RATIO, "n_shingles"))
    in_hub_group = F.expr("int(group = hub)")
    build_side = assignments.withColumn("shelf", 2 * size_class + in_hub_group)

    load = record(documents=F.count("*"), weight=F.sum(_estimate_cost()))
    agg_exprs = alias_columns(
        smallest=F.min("n_shingles"),
        furthest=F.max("reach"),
        only_group=F.when(F.min("group") == F.max("group"), F.min("group")),
        at_home=load,
    )
    hub_probes = build_side.drop(*_SIZE_BIN_KEY).join(
        _find_hubs_to_probe(multi_group_members), "doc_id"
    )
    bin_probes = skew_safe_join(
        hub_probes, build_side.groupBy(_SIZE_BIN_KEY).agg(*agg_exprs), ["hub"]
    )
    probe_side = work.stage(
        bin_probes.where(
            "smallest <= reach AND n_shingles <= furthest AND NOT only_group <=> group"
        )
    )
    bin_loads = probe_side.groupBy(*_SIZE_BIN_KEY, "at_home").agg(
        load.alias("visiting")
    )
    both_sides = union_by_name(
        build_side.withColumn("visits", F.lit(False)),
        probe_side.select(build_side.columns).withColumn("visits", F.lit(True)),
    )
    return skew_safe_join(
        both_sides, _split_size_bins(bin_loads, cell_shingles), _SIZE_BIN_KEY
    )


def links_between_groups(
    candidates: DataFrame, meetings: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare each probe batch with each cell of its size bin and return the verified links.

    Each comparison emits fewer links than it has input rows.
    """
    likely = prefilter_comparisons(candidates, meetings, minhash)
    partitioned = _partition_by_cell(
        likely.join(candidates.select("doc_id", "text"), "doc_id"), _COMPARISON_KEY
    )
    return map_batches(
        partitioned, partial(_verify_probes, minhash), "node bigint, neighbour bigint"
    )


def prefilter_comparisons(
    candidates: DataFrame, meetings: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a row per document and comparison in which its signature may match another group."""

    def explode_partition_ids(count_col: str, replicate: Column) -> Column:
        all_ids = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(replicate, all_ids).otherwise(
                F.array(_hash_partition_id(F.col(count_col)))
            )
        )

    replicated = (
        meetings.join(candidates.select("doc_id", "bits"), "doc_id")
        .withColumn("cell", explode_partition_ids("cells", F.col("visits")))
        .withColumn("batch", explode_partition_ids("batches", ~F.col("visits")))
        .select(
            *_COMPARISON_KEY, "visits", "doc_id", "group", "n_shingles", "reach", "bits"
        )
    )
    prefilter = partial(_prefilter_probes, minhash)
    return map_batches(
        _partition_by_cell(replicated, _COMPARISON_KEY),
        prefilter,
        replicated.schema.toDDL(),
    )


def _estimate_cost(size: str = "n_shingles") -> Column:
    return F.col(size) + _DOCUMENT_OVERHEAD_SHINGLES


def _hash_partition_id(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), parts)


def _partition_by_cell(df: DataFrame, cell: list[str]) -> DataFrame:
    """Repartition by the cell key and sort each cell's build rows before its probe rows."""
    return df.repartition(*cell).sortWithinPartitions(*cell, "visits")


def _split_size_bins(bin_loads: DataFrame, cell_shingles: int) -> DataFrame:
    """Compute ``cells`` and ``batches`` per size bin so each comparison fits one task's budget."""
    n_tasks = int(bin_loads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_cost = bin_loads.agg(
        F.expr("zeroifnull(sum(at_home.weight + visiting.weight))")
    ).first()[0]
    target_size = min(
        cell_shingles, max(total_cost / n_tasks / 2, cell_shingles / _MAX_SPLIT_FACTOR)
    )

    def count_splits(side: str) -> Column:
        return F.least(
            F.ceil(F.col(f"{side}.weight") / target_size), f"{side}.documents"
        )

    return bin_loads.select(
        *_SIZE_BIN_KEY,
        *alias_columns(cells=count_splits("at_home"), batches=count_splits("visiting")),
    )


def _reaches(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id`` and ``reach`` for candidates that share enough shingles to have a match."""
    shingles = candidates.select(
        "doc_id", F.explode(minhash.shingles("text")).alias("shingle")
    )
    id_ranges = shingles.groupBy("shingle").agg(
        *alias_columns(doc_id=F.min("doc_id"), last=F.max("doc_id"))
    )
    unique_counts = id_ranges.where("doc_id = last").groupBy("doc_id").count()
    n_shared = F.col("n_shingles") - F.zeroifnull("count")
    reach = minhash.largest_partner(F.col("n_shingles"), n_shared)
    with_counts = candidates.join(unique_counts, "doc_id", "left")
    return with_counts.where(reach >= n_shared).select("doc_id", reach.alias("reach"))


def _explode_buckets(candidates: DataFrame, *columns: str) -> DataFrame:
    """Return one row per candidate and bucket. The highest ``standing`` is the most central."""
    rank_key = F.struct(
        "centrality", F.bitwise_not("doc_id"), "doc_id", *columns
    ).alias("standing")
    return candidates.select(
        "doc_id", *columns, rank_key, F.explode("buckets").alias("bucket")
    )


def _join_hubs(
    candidates: DataFrame, minhash: MinHash, cell_shingles: int, work: Scratch
) -> DataFrame:
    screened = screen_hubs(candidates, minhash, cell_shingles, work)
    likely = screened.where("is_likely").withColumnRenamed("is_likely", "visits")
    hubs = (
        likely.select(_HUB_CELL_KEY)
        .distinct()
        .selectExpr("*", "hub AS doc_id", "false AS visits")
    )
    with_texts = union_by_name(likely, hubs).join(
        candidates.select("doc_id", "text"), "doc_id"
    )
    compared = map_batches(
        _partition_by_cell(with_texts, _HUB_CELL_KEY),
        partial(_verify_hub_links, minhash),
        _ASSIGNMENT_SCHEMA,
    )
    singletons = screened.where("NOT is_likely").withColumn("group", F.col("doc_id"))
    return work.stage(union_by_name(compared, singletons.select(compared.columns)))


def _verify_hub_links(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Verify candidates against their hub, which is each cell's first row and is shingled once."""
    for _, rows in groupby(_iter_rows(blocks(batches)), itemgetter(*_HUB_CELL_KEY)):
        hub_shingles = build_shingle_set(next(rows)["text"], minhash.width)
        for row in rows:
            is_linked = minhash.links(
                build_shingle_set(row["text"], minhash.width), hub_shingles
            )
            group = row["hub" if is_linked else "doc_id"]
            yield row["doc_id"], row["n_shingles"], row["reach"], row["hub"], group


def _find_multi_group_members(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the members of buckets that contain more than one group."""
    with_groups = candidates.join(
        assignments.select("doc_id", "hub", "group"), "doc_id"
    )
    members = _explode_buckets(with_groups, "hub", "group")
    agg_exprs = alias_columns(
        centre=F.max("standing"), is_mixed=F.min("group") < F.max("group")
    )
    mixed_buckets = members.groupBy("bucket").agg(*agg_exprs).where("is_mixed")
    is_outside = F.expr("group != centre.group").alias("is_outside")
    return skew_safe_join(members, mixed_buckets, ["bucket"]).select(
        "bucket", "doc_id", "hub", is_outside
    )


def _find_hubs_to_probe(members: DataFrame) -> DataFrame:
    """Return the hubs that each member outside its bucket's central group must probe.

    The pairs are deduplicated because similar texts share many buckets.
    """
    probes = members.where("is_outside").withColumnRenamed("hub", "home")
    hubs = members.select("bucket", "hub").distinct()
    other_hubs = probes.join(hubs, "bucket").where("hub != home")
    return (
        other_hubs.select("doc_id", "hub")
        .union(probes.select("doc_id", "home"))
        .distinct()
    )


class _ComparisonCell:
    """The build rows of one cell, held in memory while a task streams a batch of probe rows."""

    def __init__(self, minhash: MinHash, build_rows: list[dict]):
        self.residents = build_rows
        self._minhash = minhash
        self._shingles = {}
        self._bits, self._groups, self._sizes, self._reaches = (
            np.array([row[name] for row in build_rows])
            for name in ("bits", "group", "n_shingles", "reach")
        )

    def partners(self, probe: dict) -> list[int]:
        """Return the indices of build rows in other groups that pass the size and signature filters."""
        in_reach = (self._sizes <= probe["reach"]) & (
            probe["n_shingles"] <= self._reaches
        )
        is_likely = self._minhash.may_link(np.array(probe["bits"]), self._bits)
        return np.flatnonzero(
            in_reach & is_likely & (self._groups != probe["group"])
        ).tolist()

    def link(self, probe: dict) -> Iterator[tuple[int, int]]:
        """Yield a probe's verified links, merging the groups so later probes need only one link."""
        indices = self.partners(probe)
        probe_shingles = (
            build_shingle_set(probe["text"], self._minhash.width) if indices else set()
        )
        for index in indices:
            group = int(self._groups[index])
            if group != probe["group"] and self._minhash.links(
                probe_shingles, self._shingles_at(index)
            ):
                self._groups[self._groups == group] = probe["group"]
                yield probe["group"], group

    def _shingles_at(self, place: int) -> set[bytes]:
        if place not in self._shingles:
            self._shingles[place] = build_shingle_set(
                self.residents[place]["text"], self._minhash.width
            )
        return self._shingles[place]


def _iter_comparisons(
    minhash: MinHash, sorted_rows: Iterator[dict]
) -> Iterator[tuple[_ComparisonCell, Iterator[dict]]]:
    for _, comparison_rows in groupby(sorted_rows, itemgetter(*_COMPARISON_KEY)):
        build_rows = []
        for is_probe, rows in groupby(comparison_rows, itemgetter("visits")):
            if not is_probe:
                build_rows = list(rows)
            elif build_rows:
                yield _ComparisonCell(minhash, build_rows), rows


def _prefilter_probes(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for cell, probes in _iter_comparisons(minhash, _iter_rows(batches)):
        matched_indices = set()
        for probe in probes:
            if indices := cell.partners(probe):
                matched_indices.update(indices)
                yield tuple(probe.values())
        yield from (tuple(cell.residents[index].values()) for index in matched_indices)


def _verify_probes(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for cell, probes in _iter_comparisons(minhash, _iter_rows(blocks(batches))):
        for probe in probes:
            yield from cell.link(probe)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
