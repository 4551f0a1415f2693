"""Encode whole texts to the token ids of a ``tokenizers`` file, using ``tiktoken`` where possible.

``tokenizers`` also computes offsets and token strings, which makes it several times slower. The two
libraries agree on a plain byte-level vocabulary if its merges are ordered by token id and each
token's bytes merge back to that token. Files that fail this check fall back to ``tokenizers``.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgermill.llm.pre_tokens import SPLIT_PATTERN

# Long texts are encoded in chunks of roughly this many characters.
CHUNK_CHARS = 1 << 15
# No pre-token contains a space after a visible character, so it is safe to split a text there.
_CHUNK_BOUNDARY = re.compile("(?<=[!-~]) ")


class Encoder:
    """Encodes text without adding special tokens, padding or truncating.

    A special token that appears in the text is encoded as that token. The backends are initialized
    lazily, in the task that receives the encoder.
    """

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            self._definition = file.read()
        self.goes_by_rank = _is_rank_bpe_compatible(self._definition)
        self._tables = _build_rank_tables(self._definition) if self.goes_by_rank else {}

    def encode(self, text: str) -> np.ndarray:
        """Return all token ids of the text as a uint32 array."""
        if not self.goes_by_rank:
            return self._by_merges(text)
        # tiktoken's regex engine fails on very long runs with no chunk boundary, so those fall back.
        backends = (self._by_rank, self._by_merges)
        return np.concatenate(
            [
                backends[len(chunk) > 2 * CHUNK_CHARS](chunk)
                for chunk in _iter_text_chunks(text)
            ]
        )

    def _by_rank(self, text: str) -> np.ndarray:
        return self._ranks.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def _by_merges(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _ranks(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, **self._tables)


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _CHUNK_BOUNDARY.search(text, start + CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _build_rank_tables(tokenizer_json: str) -> dict[str, dict]:
    """Convert a byte-level vocabulary to tiktoken's rank and special-token tables.

    The vocabulary stores visible bytes as themselves and all others as code points from U+0100 up.
    """
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    config = json.loads(tokenizer_json)
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    return {"mergeable_ranks": ranks, "special_tokens": added_tokens}


def _is_rank_bpe_compatible(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = {token["content"]: token for token in config["added_tokens"]}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[flag]
            for token in added_tokens.values()
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            " " in token or sum(token in other for other in added_tokens) > 1
            for token in added_tokens
        )
    ):
        return False
    vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    merge_ids = [
        vocab.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    return (
        sum(len(token) == 1 for token in vocab) == 256
        and merge_ids == sorted(set(merge_ids) - {-1})
        and all(len(tokenize(token)) == 1 for token in vocab)
    )
