"""Match text against configured keyword lists of any size.

Keywords are compiled into trie-structured regular expressions, so the number of expressions in the
query plan and the number of passes over each text stay small regardless of the keyword count.
"""

import math
import os.path
import re
import zlib
from collections.abc import Collection, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal

_MAX_TRIES = 8


def has_keyword(
    text: Column, keywords: Collection[str], at_start: bool = False
) -> Column:
    """Check whether the text contains any literal keyword, or starts with one if ``at_start``.

    The sorted keywords are split into a few tries. Each trie's common prefix is checked first with
    a byte comparison, which is far cheaper than a regex. If the prefix is itself a keyword, the
    regex is skipped.
    """
    sorted_keywords = sorted(keywords)
    is_match = F.lit(False)
    has_literal, anchor = (text.startswith, r"\A") if at_start else (text.contains, "")
    chunk_size = max(1, math.ceil(len(sorted_keywords) / _MAX_TRIES))
    for start in range(0, len(sorted_keywords), chunk_size):
        chunk = sorted_keywords[start : start + chunk_size]
        prefix = os.path.commonprefix(chunk)
        is_match |= (
            has_literal(prefix)
            if prefix == chunk[0]
            else has_literal(prefix) & text.rlike(anchor + _build_trie_pattern(chunk))
        )
    return is_match


def find_keyword_indices(
    text: Column, keywords: Mapping[int, str], at_start: bool = False
) -> Column:
    """Return the indices of all keywords in the text, or only at its start if ``at_start``.

    The result may contain duplicates.
    """
    if not keywords:
        return collection_literal([], "array<int>")
    indices_by_keyword: dict[str, list[int]] = {}
    for index, keyword in keywords.items():
        indices_by_keyword.setdefault(keyword, []).append(index)

    # The longest match at a position implies every keyword that is a prefix of it. Spark map
    # lookups are linear scans, so keywords are bucketed into small maps by CRC32 hash.
    buckets: list[dict[str, list[int]]] = [{} for _ in indices_by_keyword]
    for keyword in indices_by_keyword:
        prefixes = (keyword[: end + 1] for end in range(len(keyword)))
        prefix_indices = [
            index for prefix in prefixes for index in indices_by_keyword.get(prefix, ())
        ]
        buckets[zlib.crc32(keyword.encode()) % len(buckets)][keyword] = prefix_indices
    bucket_maps = collection_literal(buckets, "array<map<string,array<int>>>")
    num_buckets = len(buckets)

    pattern = (r"\A({})" if at_start else "(?=({}))").format(
        _build_trie_pattern(indices_by_keyword)
    )
    longest_matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    return F.flatten(
        F.transform(
            longest_matches,
            lambda match: bucket_maps[(F.crc32(match) % num_buckets).cast("int")][
                match
            ],
        )
    )


def _build_trie_pattern(keywords: Collection[str]) -> str:
    """Build a regex that matches the longest keyword, with no two branches sharing a prefix."""
    branches = []
    for _, group in groupby(sorted(filter(None, keywords)), itemgetter(0)):
        branch_words = list(group)
        prefix = os.path.commonprefix(branch_words)
        branches.append(
            re.escape(prefix)
            + _build_trie_pattern([word[len(prefix) :] for word in branch_words])
        )
    return (
        f"(?:{'|'.join(branches)}){'?' if '' in keywords else ''}" if branches else ""
    )
