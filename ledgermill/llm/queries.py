"""Predefined queries that run the corpus operators over full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal
from ledgermill.llm import (
    bpe,
    class_model,
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
    top_k,
    whitening,
)
from ledgermill.llm.selection import held_out
from ledgermill.llm.tables import read_corpus_table
from ledgermill.llm.text import prepare_for_arrow_udf
from ledgermill.relational import alias_columns
from ledgermill.sources.scratch import Scratch

# DuckDB equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND c.vec_id != q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, using profiles trained on two of three folds."""
    docs = _read_documents(spark, data_dir)
    profiles = language.train_language_profiles(docs.where(~held_out(3)))
    return _with_held_out_flag(language.identify_languages(docs, profiles), 3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte substrings found in earlier documents."""
    docs = _read_documents(spark, data_dir)
    deduplicated = repeats.remove_repeats(
        docs, repeats.find_repeats(docs, Scratch(spark))
    )
    summary_cols = alias_columns(
        n_removed=F.col("n_bytes") - F.octet_length("kept"),
        n_spans=F.size("spans").cast("bigint"),
        kept_sha256=F.sha2("kept", 256),
    )
    return deduplicated.select("doc_id", "n_bytes", *summary_cols)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, return the ten other vectors with the highest inner product."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.find_top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on four of five folds."""
    docs = _read_documents(spark, data_dir)
    result_scratch = Scratch(spark)
    with Scratch(spark) as training_scratch:
        model = class_model.train_class_model(
            docs.where(~held_out(5)), training_scratch
        )
        return _with_held_out_flag(
            class_model.score_documents(docs, model, result_scratch), 5
        )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 1,024 tokens."""
    tokenizer = bpe.get_tokenizer_path("byte_bpe_50k.json")
    return token_counts.count_tokens(
        _read_documents(spark, data_dir), tokenizer, Scratch(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and degree of overlap."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    leaks = decontamination.find_leaks(docs, benchmark, Scratch(spark))
    return decontamination.flag_contaminated(docs, leaks)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two of three folds."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = quality.train_quality_model(docs, labels.where(~held_out(3)))
    return _with_held_out_flag(quality.score_quality(docs, model), 3)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return near_duplicates.cluster_near_duplicates(
        _read_documents(spark, data_dir), Scratch(spark)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(bpe.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    tokenized = _read_documents(spark, data_dir).withColumn(
        "trip", bpe.round_trip("text", ranks)
    )
    summary_cols = alias_columns(
        n_tokens=F.size("trip.ids").cast("bigint"),
        ids_sha256=F.sha2(
            F.concat_ws(" ", F.col("trip.ids").cast("array<string>")), 256
        ),
        decoded_sha256=F.sha2("trip.decoded", 256),
    )
    return tokenized.select("doc_id", *summary_cols)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights reservations mentioned in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top 32 whitened components, one per row, with whitening diagnostics.

    ``deviation`` grows quadratically with the number of vectors and is null if it overflows 64 bits.
    """
    embeddings = prepare_for_arrow_udf(read_corpus_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(
        embeddings, whitening.QuantizationGrid(scale=64, offset=1_000_000)
    )
    whitened = whitening.whiten(embeddings, model)
    output_cols = alias_columns(
        component=F.col("pos") + 1,
        n=F.lit(model.count).cast("bigint"),
        deviation=F.col("deviation").try_cast("bigint"),
        whitened=F.col("col"),
        explained=F.get(
            collection_literal(model.explained.tolist(), "array<double>"), "pos"
        ),
        identity_error=F.lit(whitening.identity_error(whitened)),
    )
    components = whitened.select("vec_id", "deviation", F.posexplode("whitened"))
    return components.select("vec_id", *output_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in packed 2,048-token sequences."""
    tokenizer = bpe.get_tokenizer_path("byte_bpe_50k.json")
    pieces = packing.split_into_pieces(_read_documents(spark, data_dir), tokenizer)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, Scratch(spark))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_arrow_udf(read_corpus_table(spark, data_dir, "documents"))


def _with_held_out_flag(df: DataFrame, num_folds: int) -> DataFrame:
    return df.select("doc_id", held_out(num_folds).alias("held_out"), *df.columns[1:])
