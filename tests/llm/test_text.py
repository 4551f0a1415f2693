"""Tests for NumPy tokenization and shingling against a pure-Python reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm.text import TokenizedBlock, iter_block_slices, build_shingle_set

TEXT_FRAGMENTS = ["a", "B", "é", "É", "\x00", " ", "\n", " ", "eightbyt", " a b c "]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingles_and_hashes_map_one_to_one(texts):
    hashes, offsets = TokenizedBlock(pa.array(["cut off", *texts])[1:]).shingle_hashes(
        3
    )
    pairs = set()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        assert build_shingle_set(text, 3) == set(shingles)
        pairs |= set(zip(shingles, hashes[start:end], strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_blocks_respect_size_limit_without_splitting_rows():
    sizes = np.array([4, 6, 1, 50, 0, 10])
    assert list(iter_block_slices(sizes, 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]
