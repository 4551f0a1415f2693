"""Parse MIME messages into outlines: subject, date, and the parts that reference an attachment.

Parts can nest to any depth, which no Spark schema can describe, and a recursive query would scan
all messages once per level. Each payload is instead traversed once, in the task that reads it.
"""

import json
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame

from ledgermill.tasks import flat_map

_ENVELOPE_COLUMNS = ("message_seq", "account_id", "message_id", "sender")
_OUTLINE_SCHEMA = """
    message_seq bigint, account_id bigint, message_id string, sender string,
    is_valid boolean, subject string, date_header string,
    attachments array<struct<attachment_no: int, depth: int, attachment_id: string>>"""


def parse_outlines(messages: DataFrame) -> DataFrame:
    """Return one outline row per distinct message.

    A null or malformed payload has ``is_valid`` set to false and no parts. All parts below the root
    are numbered from 1 in pre-order, whether or not they reference an attachment; the root itself
    is never counted.
    """
    return flat_map(
        messages.select("payload", *_ENVELOPE_COLUMNS),
        _parse_message_outline,
        _OUTLINE_SCHEMA,
    ).distinct()


def _parse_message_outline(payload: str | None, *envelope) -> Iterator[tuple]:
    try:
        root = _parse_json(payload or "")
    except ValueError:
        root = None
    attachments = [
        (part_no, depth, attachment_id)
        for part_no, (part, depth) in enumerate(_walk_parts(root), start=1)
        if (
            attachment_id := _get_text(
                _get_typed_member(part, "body", dict), "attachmentId"
            )
        )
    ]
    subject = _get_header(root, "Subject")
    date_header = _get_header(root, "Date")
    yield (*envelope, isinstance(root, dict), subject, date_header, attachments)


def _parse_json(payload: str) -> object:
    try:
        return json.loads(payload)
    except RecursionError:
        # The C decoder has a fixed nesting limit; the pure-Python decoder's limit can be raised.
        decoder = json.JSONDecoder()
        original_limit = sys.getrecursionlimit()
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        sys.setrecursionlimit(original_limit + 2 * len(payload))
        try:
            return decoder.decode(payload)
        finally:
            sys.setrecursionlimit(original_limit)


def _walk_parts(root: object) -> Iterator[tuple[object, int]]:
    stack = [(root, 0)]
    while stack:
        part, depth = stack.pop()
        if depth:
            yield part, depth
        stack.extend(
            (child, depth + 1)
            for child in reversed(_get_typed_member(part, "parts", list))
        )


def _get_header(root: object, name: str) -> str:
    matches = (
        header
        for header in _get_typed_member(root, "headers", list)
        if _get_text(header, "name") == name
    )
    return _get_text(next(matches, None), "value")


def _get_text(node: object, name: str) -> str:
    # JSON strings can contain lone surrogates, which cannot be encoded as UTF-8.
    return _get_typed_member(node, name, str).encode(errors="replace").decode()


def _get_typed_member(node: object, name: str, expected_type: type):
    """Return a JSON object's member if it has the expected type, else that type's empty value."""
    value = node.get(name) if isinstance(node, dict) else None
    return value if isinstance(value, expected_type) else expected_type()
