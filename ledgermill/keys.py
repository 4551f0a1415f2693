"""Key columns for accounts, statements, statement lines, and MIME messages and attachments."""

ACCOUNT_KEY = ("account_id",)
STATEMENT_KEY = (*ACCOUNT_KEY, "document_id")
STATEMENT_FILE_KEY = (*STATEMENT_KEY, "file_id", "content_sha256")
POSITION_KEY = ("page_no", "table_no", "row_no")
LINE_KEY = (*STATEMENT_KEY, *POSITION_KEY)
MESSAGE_KEY = (*ACCOUNT_KEY, "message_id")
ATTACHMENT_KEY = (*MESSAGE_KEY, "attachment_id")

# Pass as ``by`` to an analytics function to aggregate across all accounts.
GLOBAL_KEY = ()
