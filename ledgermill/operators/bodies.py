"""MIME attachment bodies, hash-partitioned so that looking up a few messages avoids a full scan.

A message's bodies are stored in the partition for its *bucket*: the low bits of its key's hash,
prefixed with a 1 bit that encodes the bit count. Each batch of bodies picks a bit count to suit its
size, so buckets stay small as the table grows and existing data is never rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.keys import MESSAGE_KEY
from ledgermill.relational import prefilter_by_keys
from ledgermill.sources.layout import BODY_BUCKET_COLUMN, prefilter_by_accounts

BODIES_PER_BUCKET = 256

_MAX_BUCKET_BITS = 16


def with_buckets(
    bodies: DataFrame, body_count: int, per_bucket: int = BODIES_PER_BUCKET
) -> DataFrame:
    """Add the bucket column, with the number of buckets sized for ``body_count`` bodies."""
    bits = min((body_count // per_bucket).bit_length(), _MAX_BUCKET_BITS)
    return bodies.withColumn(BODY_BUCKET_COLUMN, _bucket_id(bits))


def prune_to_messages(bodies: DataFrame, messages: DataFrame) -> DataFrame:
    """Prefilter ``bodies`` ahead of a join, skipping those that ``messages`` does not reference.

    If the bodies are partitioned by bucket, the messages' buckets restrict the scan through dynamic
    partition pruning. There are fewer than 2 ** 17 buckets, so they are safe to broadcast.
    """
    if BODY_BUCKET_COLUMN in bodies.columns:
        candidate_buckets = F.explode(
            F.array(*map(_bucket_id, range(_MAX_BUCKET_BITS + 1)))
        ).alias(BODY_BUCKET_COLUMN)
        buckets = (
            messages.where("size(attachments) > 0").select(candidate_buckets).distinct()
        )
        bodies = prefilter_by_accounts(bodies, messages).join(
            F.broadcast(buckets), BODY_BUCKET_COLUMN, "left_semi"
        )
    return prefilter_by_keys(bodies, messages, MESSAGE_KEY)


def _bucket_id(bits: int) -> Column:
    return F.expr(
        f"int({1 << bits} + pmod(xxhash64({', '.join(MESSAGE_KEY)}), {1 << bits}))"
    )
