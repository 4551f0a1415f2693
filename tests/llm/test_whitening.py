"""Test whitening against integer matrix products and a reference eigendecomposition."""

import math

import numpy as np
import pytest

from ledgermill.llm import queries, whitening
from tests.llm.samples import write_corpus
from tests.support import make_df, plan_of, collect_rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, whitened string, deviation string, part string"
GRID = whitening.QuantizationGrid(64, 1_000_000)


def make_embeddings_df(spark, rows):
    return make_df(spark, EMBEDDINGS_SCHEMA, [(*row, "a", "b", "c") for row in rows])


def compute_reference_whitening(vectors: list[list[float]], components: int):
    """Return per-vector deviations, whitened vectors and explained variance ratios."""
    dim, count = max(map(len, vectors)), len(vectors)
    padded = [vector + [0.0] * (dim - len(vector)) for vector in vectors]
    quantized = np.array(
        [[math.floor(64 * c) + 1_000_000 for c in row] for row in padded], object
    )
    scaled_centred = count * quantized - quantized.sum(axis=0)
    centred = (scaled_centred / count).astype(float)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    top_indices = np.argsort(-variances)[:components]
    whitened = centred @ eigenvectors[:, top_indices] / np.sqrt(variances[top_indices])
    return (
        (scaled_centred**2).sum(axis=1).tolist(),
        whitened,
        variances[top_indices] / variances.sum(),
    )


def assert_equal_up_to_signs(actual, expected):
    actual = np.array(actual)
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("rows, bits", [(1, 1), (64, 7), (131, 64)])
def test_popcounts_give_exact_cross_products(rows, bits):
    values = np.random.default_rng(bits).integers(0, 2**bits, (rows, 5), np.uint64)
    values[:, 2] = 0
    exact = values.astype(object)
    assert (whitening.compute_cross_products(values) == exact.T @ exact).all()


def test_moments_are_exact_beyond_128_bits_regardless_of_partitioning(spark):
    quantized = (
        np.random.default_rng(1).integers(-(2**20), 2**20, (300, 3)).astype(object)
        << 42
    )
    embeddings_df = make_embeddings_df(spark, enumerate((quantized / 64).tolist()))
    with_ones = np.insert(quantized, 0, 1, axis=1)
    for num_partitions in (1, 7):
        moments = whitening.compute_exact_moments(
            embeddings_df.repartition(num_partitions), GRID
        )
        assert (moments == with_ones.T @ with_ones).all()


def test_whitening_handles_malformed_rows_and_large_mean(spark):
    rng = np.random.default_rng(2)
    valid_vectors = (
        (rng.normal(0, range(1, 7), (9000, 6)) + 5000).astype(np.float32).tolist()
    )
    valid_vectors += [valid_vectors[0]] * 4000 + [valid_vectors[1][:5]]
    invalid_vectors = [None, [None, 1.0], [math.nan] * 9, [1.0, math.inf], [-math.inf]]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, -9),
        (20_000, []),
        (20_000, []),
        (None, []),
    ]
    embeddings_df = make_embeddings_df(spark, rows).coalesce(1)
    model = whitening.fit_whitening(embeddings_df, GRID, components=4)
    whitened_df = whitening.whiten(embeddings_df, model)
    actual = sorted(
        collect_rows(whitened_df),
        key=lambda row: (row["vec_id"] is None, row["vec_id"]),
    )

    deviations, expected, variance_ratios = compute_reference_whitening(
        [*valid_vectors, [], [], []], 4
    )
    assert [row["deviation"] for row in actual] == deviations
    assert_equal_up_to_signs([row["whitened"] for row in actual], expected)
    assert model.explained == pytest.approx(variance_ratios)
    assert whitening.identity_error(whitened_df) < 1e-9
    assert whitening.identity_error(whitened_df.where("vec_id < 9000")) > 0.1
    assert "Exchange" not in plan_of(whitened_df)


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        ([None, [math.nan]], 0),
        ([[], []], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 3.0], [4.0, 8.0, 3.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    data_dir = write_corpus(tmp_path, embeddings=list(enumerate(vectors)))
    actual = collect_rows(queries.whitened_embeddings(spark, data_dir))
    assert len(actual) == components * len(vectors)
    assert all(row["identity_error"] < 1e-12 for row in actual)
    assert all(row["explained"] == pytest.approx(1 / components) for row in actual)


def test_value_outside_quantization_grid_raises(spark):
    with pytest.raises(Exception, match="64-bit grid"):
        whitening.fit_whitening(make_embeddings_df(spark, [(1, [3e38])]))


def test_query_matches_reference_implementation(spark, shared_dir):
    input_rows = sorted(
        read_table_rows(shared_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    deviations, expected, variance_ratios = compute_reference_whitening(
        [row["embedding"] for row in input_rows], 32
    )
    result = (
        queries.whitened_embeddings(spark, shared_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in input_rows]).all()
    assert (actual["component"] == range(1, 33)).all() and (
        actual["n"] == len(input_rows)
    ).all()
    assert (actual["deviation"].T == deviations).all()
    assert_equal_up_to_signs(actual["whitened"], expected)
    assert (
        actual["explained"][0] == pytest.approx(variance_ratios)
        and actual["identity_error"].max() < 1e-12
    )
