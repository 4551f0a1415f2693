"""Clean and tokenize raw documents to produce training data.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
scratch directory and read back, so losing an executor only recomputes the current stage.

All stages process full texts of any length, tolerate extra columns, and return empty output for
empty input. Rows with the same id and text are kept or dropped together.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm import bpe, decontamination, near_duplicates, quality, repeats
from ledgermill.llm.selection import held_out
from ledgermill.llm.tables import read_corpus_table
from ledgermill.llm.text import prepare_for_arrow_udf, sanitize_text
from ledgermill.relational import alias_columns
from ledgermill.session import build_session
from ledgermill.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, treating null text as empty.

    If there are no labelled documents, all rows are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out(3))
    docs = prepare_for_arrow_udf(docs)
    return quality.filter_by_quality(docs, quality.train_quality_model(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all texts with no words."""
    clusters = near_duplicates.cluster_near_duplicates(docs, Scratch(spark))
    return near_duplicates.drop_near_duplicates(docs, clusters)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` if present.

    Documents trimmed to nothing are dropped; null or empty texts pass through unchanged.
    """
    trimmed = repeats.trim_documents(docs, repeats.find_repeats(docs, Scratch(spark)))
    if "n_chars" not in docs.columns:
        return trimmed
    return trimmed.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left after trimming.

    Rows that share an id, including a null id, are dropped together. Otherwise null or empty texts
    are kept. An empty benchmark keeps all rows.
    """
    raw_docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    leaks = decontamination.find_leaks_in_trimmed_docs(
        docs, raw_docs, benchmark, Scratch(spark)
    )
    return decontamination.drop_contaminated(docs, leaks)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null text) and whether they decode back to the text."""
    ranks = bpe.read_ranks(bpe.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    round_trip = bpe.round_trip("text", ranks).alias("trip")
    output_cols = alias_columns(
        token_ids=F.col("trip.ids"),
        n_tokens=F.size("trip.ids").cast("bigint"),
        round_trip=F.col("trip.decoded") == sanitize_text().cast("binary"),
    )
    return (
        prepare_for_arrow_udf(docs)
        .select("doc_id", "text", round_trip)
        .select("doc_id", *output_cols)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return Scratch(spark).stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
