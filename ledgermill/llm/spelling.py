"""Group rare spelling variants under a much more frequent word at edit distance 1.

There is no pairwise comparison. Each word's edits are generated as hashes and probed against
broadcast Bloom filters of the vocabulary. Only the hits are materialized as strings and shuffled,
and a join with the vocabulary removes false positives. Bloom filters have no false negatives, so
the result is exact. A word has at most as many neighbors as edits, so there are no hot keys.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays, bloom
from ledgermill.llm.text import iter_block_slices, sanitize_text
from ledgermill.relational import (
    alias_columns,
    record,
    skew_safe_join,
    union_by_name,
    ensure_min_parallelism,
)
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import map_batches

# Body of a regex character class matching ASCII and Latin-1 letters.
LETTERS = r"A-Za-zÀ-ÿ"
SEGMENT_BYTES = 32 << 20

_PROBE_BATCH_BYTES = 1 << 16
_BLOOM_HITS_SCHEMA = "word string, n bigint, edit string"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a ``doc_id, word`` row for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. A null or empty text yields no rows, and duplicate input rows are not
    deduplicated. A task holds all words of one text in memory, regardless of its length.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    Short words are excluded because nearly all of them are one edit from another real word.
    """
    long_words = occurrences.where(F.length("word") >= min_length)
    counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    scratch: Scratch,
    dominance: int = 5,
    bits_per_letter: float = 3,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word from ``count_words``.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The
    most frequent of them (ties broken by code-point order) is the word's ``form`` if its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. The chain of forms
    ends at the ``root``, which identifies the group. An empty vocabulary yields no rows.

    ``bits_per_letter`` and ``segment_bytes`` affect only performance. Bloom filters larger than
    ``segment_bytes`` are broadcast one segment at a time, each probed by words of the relevant lengths.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must outnumber its variant, so dominance must exceed 1"
        )
    with Scratch(vocabulary.sparkSession) as staging:
        words = staging.stage(vocabulary.select("word", F.col("n").cast("bigint")))
        pairs = find_neighbor_pairs(words, staging, bits_per_letter, segment_bytes)
        aggregations = alias_columns(
            n_near=F.count("*"), best=F.min(F.struct(-F.col("near.n"), "near"))
        )
        neighbor_stats = pairs.groupBy("word").agg(*aggregations)
        dominant = F.when(
            F.col("best.near.n") >= dominance * F.col("n"), F.col("best.near")
        )
        form_cols = alias_columns(
            n_near=F.zeroifnull("n_near"), form=dominant["word"], form_n=dominant["n"]
        )
        with_forms = staging.stage(
            words.join(neighbor_stats, "word", "left").select("word", "n", *form_cols)
        )

        root = F.coalesce("root", "word").alias("root")
        with_roots = with_forms.join(
            _resolve_roots(with_forms, dominance, staging), "word", "left"
        )
        return scratch.stage(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_neighbor_pairs(
    words: DataFrame, staging: Scratch, bits_per_letter: float, segment_bytes: int
) -> DataFrame:
    """Pair each ``word`` with every neighbor one edit away; ``near`` holds the neighbor and its count."""
    lookup = words.select(
        F.col("word").alias("edit"), F.struct("word", "n").alias("near")
    )
    confirmed = probe_edits(words, staging, bits_per_letter, segment_bytes).join(
        lookup, "edit"
    )
    forward_pair = record(word=F.col("word"), near=F.col("near"))
    reverse_pair = record(word=F.col("edit"), near=F.struct("word", "n"))
    return confirmed.select(F.inline(F.array(forward_pair, reverse_pair)))


def probe_edits(
    words: DataFrame, staging: Scratch, bits_per_letter: float, segment_bytes: int
) -> DataFrame:
    """Return ``word, n, edit`` for each edit that passes the Bloom filters, false positives included.

    Each pair is generated once: by deleting a letter from the longer word, or by substituting a
    higher code point in the word that sorts first.
    """
    spark = words.sparkSession
    shards = bloom.Shards.sized_for(words, bits_per_letter)
    bloom_blocks = staging.stage(bloom.build_blocks(words, shards))
    # Safe to collect: the number of distinct letters is bounded by the number of Unicode code points.
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct()
    alphabet = "".join(sorted(row.letter for row in letters.collect()))

    hit_dfs = [spark.createDataFrame([], _BLOOM_HITS_SCHEMA).limit(0)]
    for blocks in shards.segments(segment_bytes):
        min_shard, max_shard = shards.within(blocks)
        segment_words = words.where(
            bloom.get_word_shard("word").between(min_shard, max_shard + 1)
        )
        bits = spark.sparkContext.broadcast(bloom.collect_bits(bloom_blocks, blocks))
        probe = partial(_probe_batches, shards, blocks, bits, alphabet)
        hit_dfs.append(
            staging.stage(
                map_batches(
                    ensure_min_parallelism(segment_words), probe, _BLOOM_HITS_SCHEMA
                )
            )
        )
        bits.destroy()
    return union_by_name(*hit_dfs)


def _probe_batches(
    shards: bloom.Shards,
    blocks: range,
    bits: Broadcast,
    alphabet: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    segment = bloom.BloomSegment(shards, blocks, bits.value)
    for batch in batches:
        for rows in iter_block_slices(
            pc.binary_length(batch["word"]).to_numpy(), _PROBE_BATCH_BYTES
        ):
            hasher = bloom.WordHasher(batch["word"][rows])
            counts = batch["n"][rows].to_pylist()
            for indices, letter in _find_candidate_edits(hasher, segment, alphabet):
                for word_idx, offset in zip(
                    hasher.owners[indices].tolist(), hasher.places[indices].tolist()
                ):
                    word = hasher.words[word_idx]
                    yield word, counts[word_idx], word[:offset] + letter + word[
                        offset + 1 :
                    ]


def _find_candidate_edits(
    hasher: bloom.WordHasher, segment: bloom.BloomSegment, alphabet: str
) -> Iterator[tuple[np.ndarray, str]]:
    """Yield ``(letter indices, replacement)`` for Bloom filter hits; an empty replacement is a deletion."""
    lengths = hasher.lengths[hasher.owners]
    # Deleting any letter in a run of identical letters gives the same word, so only try the first.
    indices = np.flatnonzero(
        arrays.run_start_mask(hasher.letters) | (hasher.places == 0)
    )
    yield indices[segment.positives(hasher.without(indices), lengths[indices] - 1)], ""
    for letter in alphabet:
        indices = np.flatnonzero(hasher.letters < ord(letter))
        yield indices[
            segment.positives(hasher.replaced(indices, letter), lengths[indices])
        ], letter


def _resolve_roots(
    with_forms: DataFrame, dominance: int, staging: Scratch
) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling.

    Each hop multiplies the count by at least ``dominance``, so the counts bound the chain length.
    """
    variants = with_forms.where(F.isnotnull("form"))
    min_count, max_count = variants.agg(F.min("n"), F.max("form_n")).first()
    pointers = variants.select("word", F.col("form").alias("root"))
    hops = 1
    while min_count and min_count * dominance ** (hops + 1) <= max_count:
        next_pointers = pointers.select(
            F.col("word").alias("root"), F.col("root").alias("further")
        )
        joined = skew_safe_join(pointers, next_pointers, ["root"], "left")
        pointers = staging.stage(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops *= 2
    return pointers
