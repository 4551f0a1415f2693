"""Extract statement attachments from exported mail and assign their file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import file_names
from ledgermill.functions.text import decode_base64, null_to_empty
from ledgermill.keys import ATTACHMENT_KEY
from ledgermill.operators import mime
from ledgermill.operators.bodies import prune_to_messages
from ledgermill.operators.files import is_pdf
from ledgermill.relational import (
    find_new_rows,
    alias_columns,
    skew_safe_join,
    union_by_name,
)
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import MailTables

# The two mail providers, in order of precedence when attachments share a file name.
FLAT = "flat"
MIME = "mime"

# The flat provider's type for file attachments, as opposed to links and attached messages.
FILE_ATTACHMENT = "#microsoft.graph.fileAttachment"

LANDED_FILE_KEY = ("account_id", "file_name")
ATTACHMENT = ("provider", "message_seq", "attachment_no", "bank")


def route_messages(mail: MailTables, routes: DataFrame) -> DataFrame:
    """Return one row per distinct message and matching route, with its subject and file name."""
    columns = ("provider", "message_seq", "bank", "account_id", "subject", "file_name")
    flat_messages = _route_flat(mail.flat, routes).select(*columns).distinct()
    return flat_messages.unionByName(_route_mime(mail.mime, routes).select(*columns))


def extract_flat_attachments(messages: DataFrame) -> DataFrame:
    """Return one row per file attachment, with either its ``file_bytes`` or a ``problem``.

    Other message columns are preserved. Duplicate messages are kept too, because deduplication is
    cheaper once the binary content has been dropped.
    """
    exploded = messages.select("*", F.posexplode("attachments").alias("index", "entry"))
    files = exploded.where(F.col("entry.odata_type") == FILE_ATTACHMENT).withColumns(
        {"attachment_no": F.col("index") + 1, "encoded": F.col("entry.content_bytes")}
    )
    return _decode_attachments(
        files.drop("attachments", "index", "entry"), url_safe=False
    )


def decode_bodies(bodies: DataFrame) -> DataFrame:
    """Decode non-empty MIME bodies into ``file_bytes`` or a ``problem``. Duplicates are kept."""
    encoded_bodies = bodies.where("body_data != ''").select(
        *ATTACHMENT_KEY, F.col("body_data").alias("encoded")
    )
    return _decode_attachments(encoded_bodies, url_safe=True)


def extract_mime_attachments(outlines: DataFrame, contents: DataFrame) -> DataFrame:
    """Return one row per MIME attachment part, with its body metadata or a ``problem``.

    ``contents`` is the output of ``decode_bodies``, with the bytes replaced by a summary or an ID.
    """
    parts = outlines.select("*", F.inline("attachments")).drop("attachments")
    distinct_contents = contents.dropDuplicates(list(ATTACHMENT_KEY)).withColumn(
        "is_known", F.lit(True)
    )
    problem = F.when(F.col("is_known"), F.col("problem")).otherwise("no_content")
    attachments = skew_safe_join(parts, distinct_contents, ATTACHMENT_KEY, "left")
    return attachments.withColumn("problem", problem).drop("is_known")


def extract_statement_attachments(
    mail: MailTables, routes: DataFrame, scratch: Scratch, only_pdfs: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the attachment metadata and contents of all routed messages as separate DataFrames.

    The two join on ``content_id``. Contents are decoded as they are read and staged without a
    shuffle, so downstream logic runs on narrow rows. Attachments of one message share its file
    name; with ``only_pdfs``, non-PDFs get a ``problem`` so that a logo cannot take that name.
    """
    outlines = scratch.stage(_route_mime(mail.mime, routes))
    bodies = decode_bodies(prune_to_messages(mail.bodies, outlines))
    metadata_columns = (*LANDED_FILE_KEY, *ATTACHMENT, "problem")
    flat_attachments = extract_flat_attachments(_route_flat(mail.flat, routes)).select(
        *metadata_columns, "file_bytes"
    )
    problem = F.coalesce("problem", F.when(F.lit(only_pdfs) & ~is_pdf(), "not_pdf"))
    content_columns = {
        "problem": problem,
        "content_id": F.monotonically_increasing_id(),
    }
    contents = scratch.stage(
        union_by_name(flat_attachments, bodies).withColumns(content_columns)
    )

    is_flat = F.isnotnull("provider")
    flat_metadata = contents.where(is_flat).select(*metadata_columns, "content_id")
    mime_metadata = extract_mime_attachments(
        outlines, contents.where(~is_flat).select(*ATTACHMENT_KEY, *content_columns)
    )
    attachments = union_by_name(
        flat_metadata.dropDuplicates(list(ATTACHMENT)),
        mime_metadata.select(*flat_metadata.columns),
    )
    return attachments, contents.select("content_id", "file_bytes")


def assign_file_names(attachments: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Assign each unused name to its first decoded attachment; all others get a ``problem``.

    Only names and attachment identifiers are aggregated, so heavily repeated names stay cheap.
    """
    attachment_id = F.struct(*ATTACHMENT)
    decoded = attachments.where("problem IS NULL")
    first_per_name = decoded.groupBy(*LANDED_FILE_KEY).agg(
        F.min(attachment_id).alias("winner")
    )
    assignments = find_new_rows(existing_names, first_per_name, LANDED_FILE_KEY)
    skip_reason = F.when(F.isnull("winner"), "name_exists").when(
        F.col("winner") != attachment_id, "repeated_name"
    )
    joined = skew_safe_join(attachments, assignments, LANDED_FILE_KEY, "left")
    return joined.withColumn("problem", F.coalesce("problem", skip_reason)).drop(
        "winner"
    )


def _route_flat(messages: DataFrame, routes: DataFrame) -> DataFrame:
    return _join_routes(
        messages, routes, FLAT, file_names.iso_date_stamp(F.col("received_text"))
    )


def _route_mime(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Route MIME messages, parsing only the payloads from known senders."""
    bank_messages = messages.join(
        _get_provider_routes(routes, MIME), _matches_route_sender(), "left_semi"
    )
    date_stamp = file_names.header_date_stamp(F.col("date_header"))
    return _join_routes(mime.parse_outlines(bank_messages), routes, MIME, date_stamp)


def _get_provider_routes(routes: DataFrame, provider: str) -> DataFrame:
    lowercase_columns = alias_columns(
        route_sender=F.lower("sender"),
        subject_query=F.lower(null_to_empty(F.col("subject_query"))),
    )
    return routes.where(F.col("provider") == provider).select(
        "bank", "provider", *lowercase_columns
    )


def _matches_route_sender() -> Column:
    return F.lower("sender") == F.col("route_sender")


def _join_routes(
    messages: DataFrame, routes: DataFrame, provider: str, date_stamp: Column
) -> DataFrame:
    subject = null_to_empty(F.col("subject"))
    join_condition = _matches_route_sender() & F.contains(
        F.lower(subject), "subject_query"
    )
    file_name = file_names.build_attachment_name(F.col("bank"), subject, date_stamp)
    return (
        messages.where("size(attachments) > 0")
        .join(_get_provider_routes(routes, provider), join_condition)
        .withColumns({"subject": subject, "file_name": file_name})
        .drop("route_sender", "subject_query")
    )


def _decode_attachments(attachments: DataFrame, url_safe: bool) -> DataFrame:
    problem = F.when(F.isnull("encoded"), "no_content").when(
        F.isnull("file_bytes"), "bad_base64"
    )
    decoded = attachments.withColumn(
        "file_bytes", decode_base64(F.col("encoded"), url_safe)
    )
    return decoded.withColumn("problem", problem).drop("encoded")
