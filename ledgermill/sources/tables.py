"""Schemas and readers for the input tables. Schemas are declared, never inferred."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "account_id bigint, document_id string, page_no int, table_no int, row_no bigint"
)
VALUE_SCHEMA = """
    txn_date date, description string,
    debit decimal(18,2), credit decimal(18,2), balance decimal(18,2)"""

SCHEMAS = {
    "ledger_entries": f"""
        txn_id bigint, {LINE_SCHEMA}, {VALUE_SCHEMA}, category string, loaded_at timestamp""",
    "raw_rows": f"{LINE_SCHEMA}, cells array<string>, extracted_at timestamp",
    "statement_files": """
        file_id bigint, account_id bigint, folder string, file_name string, file_bytes binary,
        modified_at timestamp""",
    "account_passwords": "account_id bigint, pdf_passwords string",
    "mail_flat": """
        message_seq bigint, account_id bigint, message_id string, sender string, subject string,
        received_text string,
        attachments array<struct<odata_type: string, content_bytes: string>>""",
    "mail_mime": """
        message_seq bigint, account_id bigint, message_id string, sender string, payload string""",
    "mail_bodies": "account_id bigint, message_id string, attachment_id string, body_data string",
    "category_edits": "edit_id bigint, txn_id bigint, new_category string, edited_at timestamp",
    "search_requests": """
        request_id bigint, account_id bigint, question string, request_kind string,
        criteria struct<
            date_from: string, date_to: string, category: string, min_debit: decimal(18,2)>,
        group_field string, measure_name string""",
    "expense_questions": """
        question_id bigint, account_id bigint, asked_at timestamp, question string""",
    "app_settings": "setting_name string, setting_value string",
    "bank_layouts": "bank_key string, layout_json string",
    "mail_routes": "bank string, provider string, sender string, subject_query string",
}


class MailTables(NamedTuple):
    """Messages from both mail providers, plus the attachment bodies referenced by MIME messages."""

    flat: DataFrame
    mime: DataFrame
    bodies: DataFrame


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger entries used by searches and reports."""
    return read_table(spark, data_dir, "ledger_entries")


def read_mail(spark: SparkSession, data_dir: str) -> MailTables:
    """Read both mail exports."""
    table_names = ("mail_flat", "mail_mime", "mail_bodies")
    return MailTables(*(read_table(spark, data_dir, name) for name in table_names))
