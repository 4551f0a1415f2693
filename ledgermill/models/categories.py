"""Category suggestions from a decision list (Yarowsky, ACL 1994).

A description is mostly boilerplate around one informative name, so the prediction comes from the
single highest-confidence feature rather than a sum over all features. The model is a human-readable
table of features (the ``clue`` column). Training is an aggregation and inference is a join, so the
vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import safe_divide
from ledgermill.relational import alias_columns, skew_safe_join, union_by_name
from ledgermill.rules import OTHER

# Pseudo-count of counter-examples per feature, so one seen only once does not get full confidence.
_CONFIDENCE_SMOOTHING = 0.5

# Added to every training row. It predicts the majority category for rows with no known feature.
_DEFAULT_FEATURE = "*"

# Limits on the most frequent features, such as "UPI", which are broadcast to avoid join skew.
_FREQUENT_CLUES = 20_000
_FREQUENT_CLUE_BYTES = 128

# Each description explodes into many features, so shuffle size is a poor guide to task size.
ROWS_PER_TASK = 250_000


def train(labelled: DataFrame) -> DataFrame:
    """Return one row per feature with its majority ``category``, ``confidence`` and ``support``."""
    count = F.col("count")
    description_counts = labelled.groupBy(_normalize_description(), "category").count()
    features = description_counts.withColumn(
        "clue", F.explode(F.array_append(_extract_features(), _DEFAULT_FEATURE))
    )
    feature_counts = features.groupBy("clue", "category").agg(
        F.sum(count).alias("count")
    )
    aggregations = alias_columns(
        category=F.min_by("category", F.struct(-count, "category")),
        confidence=F.max(count) / (F.sum(count) + _CONFIDENCE_SMOOTHING),
        support=F.sum(count),
    )
    return feature_counts.groupBy("clue").agg(*aggregations)


def suggest(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each row's category from its highest-confidence feature.

    Normalized descriptions are deduplicated so each is scored once. An empty model returns no rows.
    """
    normalized = rows.select(
        "txn_id", F.col("category").alias("stored_category"), _normalize_description()
    )
    best_match = F.max(
        F.struct("confidence", F.col("category").alias("suggested_category"))
    )
    num_partitions = (
        rows.count() // ROWS_PER_TASK
        + rows.sparkSession.sparkContext.defaultParallelism
    )
    descriptions = (
        normalized.select("wording").distinct().repartition(num_partitions, "wording")
    )
    features = descriptions.withColumn("clue", F.explode(_extract_features()))
    frequent = _rank_frequent_features(model)
    frequent_matches = (
        features.join(frequent, "clue")
        .groupBy("wording")
        .agg(F.max("strength").alias("strength"))
    )
    rare = features.join(frequent, "clue", "left_anti")
    matches = union_by_name(
        frequent_matches.join(frequent, "strength"), rare.join(model, "clue")
    )
    scores = matches.groupBy("wording").agg(best_match.alias("best"))

    default_rule = (
        model.where(F.col("clue") == _DEFAULT_FEATURE)
        .select("category", "confidence")
        .first()
    )
    default_category, default_confidence = default_rule or (None, None)
    prediction_columns = alias_columns(
        suggested_category=F.coalesce(
            "best.suggested_category", F.lit(default_category)
        ),
        confidence=F.coalesce("best.confidence", F.lit(default_confidence)),
    )
    scored = skew_safe_join(
        normalized, scores, ["wording"], "left" if default_rule else "inner"
    )
    return scored.select("txn_id", "stored_category", *prediction_columns)


def compute_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute accuracy per stored label, plus an overall rollup row with a null label."""
    num_correct = F.expr("count_if(suggested_category = stored_category)")
    metrics = alias_columns(
        row_count=F.count("*"),
        right_count=num_correct,
        accuracy=safe_divide(num_correct, F.count("*")),
    )
    labelled = suggestions.where(F.col("stored_category") != OTHER)
    return labelled.rollup("stored_category").agg(*metrics)


def _rank_frequent_features(model: DataFrame) -> DataFrame:
    """Return the features to broadcast, ranked by ascending confidence in ``strength``.

    With an integer rank, a task keeps only the maximum for each description. Aggregating confidence
    and category together would make Spark buffer and sort every feature row in the task.
    """
    short_features = model.where(F.octet_length("clue") <= _FREQUENT_CLUE_BYTES)
    frequent = short_features.orderBy(F.desc("support"), "clue").limit(_FREQUENT_CLUES)
    confidence_rank = F.row_number().over(
        Window.orderBy("confidence", "category", "clue")
    )
    return F.broadcast(frequent.withColumn("strength", confidence_rank))


def _normalize_description() -> Column:
    """Uppercase the description and keep letters and slashes; digits are mostly serial numbers."""
    return F.regexp_replace(F.upper("description"), r"[^\p{L}\p{M}/]+", " ").alias(
        "wording"
    )


def _extract_features() -> Column:
    """Return the distinct words and slash-delimited fields of a normalized description."""
    return F.array_remove(
        F.array_union(F.split("wording", "[ /]"), F.split("wording", "/")), ""
    )
