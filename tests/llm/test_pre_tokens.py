"""Tests for pre-tokenization against tokenizers and tiktoken on all Unicode letters and numbers."""

import sys

import regex
import tiktoken
from tokenizers.pre_tokenizers import ByteLevel

from ledgermill.llm.pre_tokens import make_splitter

ALL_UNICODE_CHARS = "".join(
    map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
)


def test_splitter_matches_byte_level_pre_tokenizer():
    text = "'s".join(regex.findall(r"[\p{L}\p{N}\s]", ALL_UNICODE_CHARS))
    pre_tokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    assert make_splitter()(text) == [text[start:end] for _, (start, end) in pre_tokens]


def test_character_classes_match_tiktoken():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        encoding = tiktoken.Encoding(
            "bytes", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(encoding.encode_ordinary(ALL_UNICODE_CHARS)).decode()
        assert make_splitter(char_class)(ALL_UNICODE_CHARS) == list(matched)
