"""Split texts into pre-tokens, the segments that byte-level BPE encodes independently.

Which characters count as letters or numbers depends on the regex engine's Unicode version. Models
expect the token ids that the tokenizer libraries produce, so those libraries' Unicode tables are
authoritative. Characters that the ``regex`` package classifies differently are replaced with a
placeholder of the correct class before matching.
"""

import sys
from collections.abc import Callable
from functools import cache

import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace

# Pre-tokenization pattern of GPT-2-style byte-level vocabularies, applied before any BPE merge.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LETTER = "x"
_NUMBER = "0"
_UNASSIGNED = chr(0xFFFF)
_SURROGATES = range(0xD800, 0xE000)
_UNICODE_PLANE_SIZE = 1 << 16

SplitFn = Callable[[str], list[str]]


def make_splitter(pattern: str = SPLIT_PATTERN) -> SplitFn:
    """Return a function that lists the matches of ``pattern`` in a text and can be sent to executors."""
    compiled = regex.compile(pattern)
    substitutions = _build_char_substitutions()

    def split(text: str) -> list[str]:
        if text.isascii() or substitutions.keys().isdisjoint(text):
            return compiled.findall(text, concurrent=False)
        substituted = "".join(map(substitutions.get, text, text))
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(substituted)
        ]

    return split


@cache
def _build_char_substitutions() -> dict[str, str]:
    """Scan all code points and map those that the two engines classify differently to placeholders."""
    regex_only, tokenizers_only = {}, {}
    for plane_start in range(0, sys.maxunicode, _UNICODE_PLANE_SIZE):
        codes = (
            code
            for code in range(plane_start, plane_start + _UNICODE_PLANE_SIZE)
            if code not in _SURROGATES
        )
        plane = "".join(map(chr, codes))
        for negated_class, placeholder in ((r"\P{L}+", _LETTER), (r"\P{N}+", _NUMBER)):
            regex_chars = set(regex.sub(negated_class, "", plane))
            tokenizers_chars = set(
                Replace(Regex(negated_class), "").normalize_str(plane)
            )
            regex_only |= dict.fromkeys(regex_chars - tokenizers_chars, _UNASSIGNED)
            tokenizers_only |= dict.fromkeys(
                tokenizers_chars - regex_chars, placeholder
            )
    return regex_only | tokenizers_only
