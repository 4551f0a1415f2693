"""Count the tokens in each document without materializing its token ids.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each one independently. The
subwords of each distinct pre-token are therefore counted only once, and a document's token count is
the sum of those counts, weighted by its pre-token frequencies.
"""

import json
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ledgermill.llm import lexicon
from ledgermill.llm.pre_tokens import SplitFn, make_splitter
from ledgermill.llm.text import BLOCK_BYTES, iter_block_slices
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import make_arrow_udf


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    scratch: Scratch,
    limit: int = 1024,
    frequent_terms: int = lexicon.MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` (``n_tokens > limit``) for each input row.

    ``tokenizer_path`` is a ``tokenizers`` JSON file with a byte-level pre-tokenizer and no
    normalizer; other kinds raise ``ValueError``. No special tokens are added, and there is no
    padding or truncation. A special token that appears in a text counts as one token. Null or empty
    texts have zero bytes and tokens. Rows with null or duplicate ids are counted separately, and
    empty input gives empty output. A task holds all pre-tokens of a text in memory, however long.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    split = PreTokenizer(json.loads(tokenizer_json), make_splitter()).split
    count_subwords = make_arrow_udf(SubwordCounter(tokenizer_json).count, "bigint")
    with Scratch(docs.sparkSession) as local_scratch:
        distinct_terms = lexicon.count_terms(docs, split)
        subword_counts = local_scratch.stage(
            distinct_terms.withColumn("n_tokens", count_subwords("term"))
        )
        doc_totals = lexicon.sum_term_values(
            docs,
            split,
            subword_counts,
            _count_bytes,
            "n_bytes bigint",
            local_scratch,
            frequent_terms,
        )
        return scratch.stage(
            doc_totals.withColumn("over_limit", F.col("n_tokens") > limit)
        )


class PreTokenizer:
    """Splits texts on added tokens, then splits the remaining segments with the byte-level regex."""

    def __init__(self, config: dict, split_fn: SplitFn):
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        if (
            config.get("normalizer")
            or "merges" not in config["model"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("Only plain byte-level BPE can be counted by pre-token")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._by_pattern = split_fn

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text."""
        chunks = [
            pa.array(
                map(self._pre_tokens, texts[row_slice].to_pylist()),
                pa.list_(pa.string()),
            )
            for row_slice in iter_block_slices(
                pc.binary_length(texts).to_numpy(), BLOCK_BYTES
            )
        ]
        return pa.concat_arrays(chunks)

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokens: list[str] = []
        for index, segment in enumerate(self._added.split(text)):
            pre_tokens += [segment] if index % 2 else self._by_pattern(segment)
        return pre_tokens


class SubwordCounter:
    """Counts the subwords in individual pre-tokens using the tokenizer's BPE model."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def count(self, pre_tokens: pa.Array) -> Iterator[pa.Array]:
        """Yield an array with the subword count of each pre-token."""
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        yield pa.array(
            [len(encode(pre_token)) for pre_token in pre_tokens.to_pylist()], pa.int64()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        model = json.loads(self._definition)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = list(map(tuple, pairs))
        ignore_merges = model.get("ignore_merges", False)
        tokenizer = Tokenizer.from_str(self._definition)
        # Disable the cache: pre-tokens are distinct, and it would outlive the model in the worker.
        tokenizer.model = BPE(
            model["vocab"], merges, cache_capacity=0, ignore_merges=ignore_merges
        )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.pre_tokenizer.use_regex = False
        return tokenizer


def _count_bytes(texts: pa.Array, _: pa.ListArray) -> dict[str, np.ndarray]:
    return {"n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64)}
