"""End-to-end tests for the corpus pipeline, and empty-table tests for every query."""

import zlib

import pytest

import corpus_pipeline
from ledgermill.llm import bpe, queries
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_prose,
    write_corpus,
)
from tests.support import tuples

QUERIES = [
    function
    for name, function in vars(queries).items()
    if getattr(function, "__module__", None) == queries.__name__
    and not name.startswith("_")
]


def make_corrupted_text(seed: int) -> str:
    """Return deliberately corrupted text to use as a low-quality sample."""
    return " ".join(f"{word.upper()}###" for word in make_prose(seed, 150).split())


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(spark, tmp_path):
    passage = make_prose(900, 60)
    benchmark_item = make_prose(901, 30)
    split_item = make_prose(902, 40)
    clean_texts = {seed: make_prose(seed, 200) for seed in range(40)} | {
        40: f"{make_prose(40, 200)} {passage}"
    }
    clean_texts[41] = (
        f"{make_prose(41, 200)} {' '.join(split_item.split()[:14])} {make_prose(42, 20)}"
    )
    corrupted_texts = {100 + seed: make_corrupted_text(seed) for seed in range(20)}
    injected_texts = {
        200: make_corrupted_text(77),
        201: clean_texts[3],
        202: apply_random_edits(clean_texts[4], 0, 2),
        203: f"{make_prose(203, 200)}.{passage}",
        204: f"{make_prose(204, 100)} {benchmark_item} {make_prose(205, 100)}",
        205: f"{make_prose(206, 200)}!{benchmark_item}",
        206: f"{make_prose(207, 100)} {split_item} {make_prose(208, 100)}",
    }
    input_texts = clean_texts | corrupted_texts | injected_texts
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "aa", None, len(text))
            for doc_id, text in input_texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean_texts), 0)
            for doc_id in clean_texts | corrupted_texts
        ],
        benchmark=[(1, benchmark_item), (2, split_item)],
    )
    ranks = bpe.read_ranks(bpe.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    result_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = result_df.select(
        "doc_id", bpe.decode("token_ids", ranks).cast("string"), "round_trip"
    )
    expected = clean_texts | {
        203: f"{make_prose(203, 200)}.",
        205: f"{make_prose(206, 200)}!",
    }
    assert tuples(decoded_df) == [
        (doc_id, text, True) for doc_id, text in expected.items()
    ]


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, scratch, tmp_path):
    rows = make_edge_case_rows()
    corpus_dir = write_corpus(tmp_path)
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    expected = tuples(docs_df, "doc_id", "text", "n_chars")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = scratch.stage(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes, name
        assert tuples(result_df, "doc_id", "text", "n_chars") == expected, name
        docs_df = result_df
    assert tuples(encode(spark, docs_df, corpus_dir), "round_trip") == [(True,)] * len(
        rows
    )


def test_quality_filter_and_decontamination_apply_to_edge_case_rows(
    spark, scratch, tmp_path
):
    good_rows = [(seed, make_prose(seed, 200)) for seed in range(10, 40)]
    labeled_rows = good_rows + [
        (seed, make_corrupted_text(seed)) for seed in range(100, 120)
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id, _ in labeled_rows]
    corpus_dir = write_corpus(
        tmp_path, labels=labels, benchmark=[(1, make_prose(2, 40))]
    )
    docs_df = make_documents_df(
        spark,
        [
            *labeled_rows,
            *make_edge_case_rows(long_words=900),
            (None, make_corrupted_text(5)),
        ],
    )
    filtered = tuples(
        corpus_pipeline.keep_good_quality(spark, docs_df, corpus_dir), "doc_id", "text"
    )
    assert (
        filtered[:30] == good_rows
        and (None, make_prose(2, 40)) in filtered
        and (None, make_corrupted_text(5)) not in filtered
    )

    trimmed_df = scratch.stage(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, corpus_dir)
    )
    decontaminated = tuples(
        corpus_pipeline.drop_benchmark_leaks(spark, trimmed_df, corpus_dir),
        "doc_id",
        "text",
    )
    trimmed_rows = tuples(trimmed_df, "doc_id", "text")
    contaminated_ids = {
        doc_id for doc_id, text in trimmed_rows if text == make_prose(2, 40)
    }
    assert contaminated_ids == {999, None} and decontaminated == [
        row for row in trimmed_rows if row[0] not in contaminated_ids
    ]


@pytest.mark.parametrize("query", [queries.document_languages, queries.quality_scores])
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, query):
    texts = {
        doc_id: (
            make_prose(doc_id, 60, "bb") if doc_id % 2 else make_corrupted_text(doc_id)
        )
        for doc_id in range(30)
    }
    results = []
    for flipped_ids in (
        set(),
        {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 3 == 1},
    ):
        labels = {doc_id: doc_id % 2 ^ (doc_id in flipped_ids) for doc_id in texts}
        rows = [
            (doc_id, text, f"l{labels[doc_id]}", None, 0)
            for doc_id, text in texts.items()
        ]
        corpus_dir = write_corpus(
            tmp_path, documents=rows, labels=[(*item, 0) for item in labels.items()]
        )
        results.append(tuples(query(spark, corpus_dir)))
    assert results[0] == results[1]


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
