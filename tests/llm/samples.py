"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df

SYLLABLES = {
    "aa": "ta ko mi ru sen ba lo chi".split(),
    "bb": "sch ung keit ü ber zw ach ö".split(),
    "cc": "да не ли про ст ов ки жу".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score spans text_hash anchor bucket cell component_id kept words rule match term count label
    row_key dropped_doc_id others untouched answer judged sketch item_id n_items token_ids a.b
""".split()


def make_prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 345 !!! ---",
    "Don't SHOUT, it's   we'll\n\n  they've 'quoted' ''s  ",
    "ÉCOLE Straße İstanbul K no break wide　space \x1c\x85 nul\x00byte",
    "漢字かな交じり文 😀👩‍👩‍👧 é ٣٤ ½",
    # Letters and a digit that are only assigned in recent Unicode versions.
    "new\u088f's \U000323b0're 7\U00011de0'll \ua7ce'd",
    "before<|endoftext|> after <|endoftext|><|endoftext|> <|endoftext",
    "a" * 3001,
    "ab " * 700,
]


def make_edge_case_rows(first_id: int = 1000, long_words: int = 110_000) -> list[tuple]:
    """Return edge-case texts, a multi-block text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, make_prose(1, long_words)], first_id))
    duplicate_row = (first_id - 1, make_prose(2, 40))
    duplicate_id_rows = [
        (first_id - 2, make_prose(3, 30)),
        (first_id - 2, make_prose(4, 50)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, make_prose(2, 40)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that expose column name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("in the way"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_corpus(folder, **tables: list) -> str:
    """Write every corpus table as Parquet; tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
