"""Test language identification and mixture estimation."""

import math

import numpy as np
import pytest

from ledgermill.llm import language, queries
from tests.llm.samples import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
)
from tests.support import make_df, plan_of, collect_rows, read_table_rows, tuples

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (make_prose(seed, 300, lang), lang) for lang in SYLLABLES for seed in range(4)
    ]
    rows += [(None, "aa"), (make_prose(9, 300, "bb"), None)]
    return language.train_language_profiles(make_df(spark, LABELLED_SCHEMA, rows))


def test_predicts_language_of_held_out_documents(spark, shared_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(shared_dir, "documents")
    }
    held_out_rows = collect_rows(
        queries.document_languages(spark, shared_dir).where("held_out")
    )
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.97
    )


def test_estimates_mixture_weights_and_ignores_single_foreign_phrase(spark, profiles):
    rows = [
        (1, f"{make_prose(20, 210, 'bb')} {make_prose(21, 90, 'cc')}"),
        (
            2,
            f"{make_prose(22, 150, 'cc')} {make_prose(23, 90, 'aa')} {make_prose(24, 60, 'bb')}",
        ),
        (3, f"{make_prose(25, 300, 'aa')} {make_prose(26, 3, 'cc')}"),
    ]
    result_df = language.identify_languages(
        make_df(spark, "doc_id bigint, text string", rows), profiles
    )
    assert "Exchange" not in plan_of(result_df)
    actual = {
        row.doc_id: (row.lang_pred, dict(row.mixture)) for row in result_df.collect()
    }
    assert actual[1] == ("bb", pytest.approx({"bb": 0.7, "cc": 0.3}, abs=0.02))
    assert actual[2] == (
        "cc",
        pytest.approx({"cc": 0.5, "aa": 0.3, "bb": 0.2}, abs=0.02),
    )
    assert actual[3] == ("aa", {"aa": 1.0})


def test_expectation_maximization_matches_grid_search():
    likelihood = np.array([[1, 1, 1, 0.05, 0.6], [0.1, 0.02, 0.3, 1, 1]])
    weights, log_likelihoods = language.fit_mixtures(likelihood, np.array([0, 5]))
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(
        np.outer(grid, likelihood[0]) + np.outer(1 - grid, likelihood[1])
    ).sum(axis=1)
    assert weights[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.01)
    assert log_likelihoods[0] == pytest.approx(grid_scores.max(), abs=1e-3)


def test_mixtures_match_reference_implementation(spark, profiles):
    tables = dict(zip(profiles.languages, profiles.tables()))

    def compute_likelihoods(words: list[bytes]) -> dict[str, float]:
        trigrams = [
            (b" %s " % word)[pos : pos + 3]
            for word in words
            for pos in range(len(word))
        ]
        buckets = [
            int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 16 for trigram in trigrams
        ]
        log_probs = {
            lang: float(table[buckets].sum()) / 3 for lang, table in tables.items()
        }
        return {
            lang: max(math.exp(log_prob - max(log_probs.values())), 1e-4)
            for lang, log_prob in log_probs.items()
        }

    def fit_weights(phrases: list[dict], langs: list[str]) -> tuple[dict, float]:
        weights = dict.fromkeys(langs, 1 / len(langs))
        for _ in range(100):
            totals = [
                sum(weights[lang] * phrase[lang] for lang in langs)
                for phrase in phrases
            ]
            for lang in langs:
                weights[lang] *= np.mean(
                    [phrase[lang] / total for phrase, total in zip(phrases, totals)]
                )
        return weights, sum(map(math.log, totals))

    def estimate_mixture(text: str) -> dict[str, float]:
        words = text.encode().split()
        phrases = [
            compute_likelihoods(words[pos : pos + 3]) for pos in range(0, len(words), 3)
        ]
        ranking = sorted(
            tables, key=fit_weights(phrases, list(tables))[0].get, reverse=True
        )
        fits = [
            fit_weights(phrases, ranking[:size]) for size in range(1, len(ranking) + 1)
        ]
        while len(fits) > 1 and fits[1][1] - fits[0][1] > 2 * math.log1p(len(phrases)):
            del fits[0]
        return fits[0][0]

    texts = [
        f"{make_prose(n, 40, 'aa')} {make_prose(n, 3 * n, 'bb')} {make_prose(n, n, 'cc')}"
        for n in range(12)
    ]
    actual = tuples(
        language.identify_languages(
            make_documents_df(spark, list(enumerate(texts))), profiles
        )
    )
    assert [dict(row[3]) for row in actual] == [
        pytest.approx(estimate_mixture(t), abs=1e-3) for t in texts
    ]


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    rows = make_edge_case_rows()
    actual = collect_rows(
        language.identify_languages(make_documents_df(spark, rows), profiles)
    )
    non_alphabetic_ids = [
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    ]
    undetermined = [row for row in actual if row["lang_pred"] == "und"]
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert {row["doc_id"] for row in undetermined} == set(non_alphabetic_ids)
    assert all(row["score"] == 0 and row["mixture"] == [] for row in undetermined)


def test_handles_ties_empty_training_set_and_many_labels(spark):
    docs_df = make_documents_df(spark, [(1, "tako")])
    tied_df = make_df(spark, LABELLED_SCHEMA, [("tako", "zz"), ("tako", "yy")])
    assert (
        language.identify_languages(
            docs_df, language.train_language_profiles(tied_df)
        ).first()[1]
        == "yy"
    )
    empty_profiles = language.train_language_profiles(tied_df.limit(0))
    assert (
        language.identify_languages(docs_df, empty_profiles).first().lang_pred == "und"
    )
    rows = [
        ("".join(chr(0x4E00 + 7 * n + offset) for offset in range(7)), f"l{n}")
        for n in range(600)
    ]
    many_profiles = language.train_language_profiles(
        make_df(spark, LABELLED_SCHEMA, rows * 2).coalesce(1)
    )
    result_df = language.identify_languages(
        make_documents_df(spark, [(1, rows[599][0] * 3)]), many_profiles
    )
    assert len(many_profiles.languages) == 600 and result_df.first().lang_pred == "l599"
