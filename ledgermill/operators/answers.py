"""Format the results of interpreted questions as natural-language answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import TOTAL, safe_divide, total
from ledgermill.functions.text import collection_literal
from ledgermill.operators.questions import MONTHLY_AVERAGE
from ledgermill.relational import alias_columns, skew_safe_join, union_by_name

CURRENCY = "₹"

_MEASURE_VERBS = {"debit": "spent", "credit": "received", "turnover": "moved"}


def answer(interpreted: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each question's interpretation, ``status``, totals and ``answer`` text.

    A question gets one row for each of its ``groups``, with no limit, or a single row with a null
    group if it has none. Every row carries the question's overall count and total;
    ``group_answer`` describes that row's group.
    """
    key = ["question_id"]
    count = F.col("transaction_count")
    amount = F.col("total_amount")
    aggregations = alias_columns(
        transaction_count=F.sum(count), total_amount=total(amount)
    )
    totals = groups.groupBy(key).agg(*aggregations)
    status = (
        F.when(F.isnotnull("doubt"), "not_understood")
        .when(F.isnull("transaction_count"), "no_match")
        .otherwise("answered")
    )
    zero_if_understood = F.when(F.isnull("doubt"), 0)
    result_columns = alias_columns(
        conditions=F.when(F.isnull("doubt"), F.trim(_format_conditions())),
        status=status,
        transaction_count=F.coalesce("transaction_count", zero_if_understood),
        total_amount=F.coalesce("total_amount", zero_if_understood).cast(TOTAL),
        answer=F.coalesce("doubt", _format_answer()),
    )
    question_columns = (
        "account_id",
        "question",
        "purpose",
        "measure_name",
        "group_field",
    )
    answers = interpreted.join(totals, key, "left").select(
        *key, *question_columns, *result_columns
    )

    group_label = F.when(F.col("group_value") != "", F.col("group_value")).otherwise(
        "unnamed"
    )
    group_columns = alias_columns(
        group_count=count,
        group_amount=amount,
        group_answer=_concat_parts(
            group_label,
            ": ",
            _format_money(amount),
            " in ",
            _format_transaction_count(count),
        ),
    )
    group_answers = skew_safe_join(
        groups.select(*key, "group_value", *group_columns), answers, key
    )
    return union_by_name(answers.where("status != 'answered'"), group_answers)


def _format_answer() -> Column:
    """Format the totals along with the filter conditions, so a misinterpretation is visible."""
    count = F.col("transaction_count")
    amount = F.col("total_amount")
    num_months = F.aggregate(
        "spans",
        F.lit(0.0),
        lambda acc, span: acc + F.months_between(F.date_add(span.last, 1), span.first),
    )
    average_text = F.when(
        F.col("purpose") == MONTHLY_AVERAGE,
        _concat_parts(_format_money(safe_divide(amount, num_months)), " a month"),
    ).otherwise(_concat_parts(_format_money(safe_divide(amount, count)), " each"))
    verb = collection_literal(_MEASURE_VERBS, "map<string,string>")[
        F.col("measure_name")
    ]
    format_args = (
        verb,
        _format_money(amount),
        _format_transaction_count(count),
        _format_conditions(),
        average_text,
    )
    answer_text = F.format_string("You %s %s in %s%s, %s on average.", *format_args)
    return F.when(count > 0, answer_text).otherwise(
        _concat_parts("No transactions found", _format_conditions(), ".")
    )


def _format_conditions() -> Column:
    def format_label(column: str) -> Column:
        return F.lower(F.translate(column, "_", " "))

    def format_date_range(span: Column) -> Column:
        range_text = F.concat_ws(
            "", _concat_parts(" from ", span.first), _concat_parts(" up to ", span.last)
        )
        return F.when(
            span.first == span.last, _concat_parts(" on ", span.first)
        ).otherwise(range_text)

    return F.concat_ws(
        "",
        _concat_parts(" for ", format_label("category")),
        _concat_parts(' mentioning "', F.lower("keyword"), '"'),
        _concat_parts(" paid by ", format_label("payment_method")),
        _concat_parts(" paid to ", F.col("recipient_name")),
        _concat_parts(" of ", format_label("amount_range"), " amounts"),
        _concat_parts(" of ", _format_money(F.col("min_amount")), " or more"),
        _concat_parts(" of ", _format_money(F.col("max_amount")), " or less"),
        _concat_parts(" to a ", format_label("send_to")),
        _concat_parts(" on a ", F.col("day_of_week")),
        F.when(F.col("is_weekend"), " on weekends").when(
            ~F.col("is_weekend"), " on weekdays"
        ),
        F.array_join(F.transform("spans", format_date_range), " and"),
        F.when(F.col("is_recurring"), " (recurring only)"),
        F.when(~F.col("is_recurring"), " (not recurring)"),
        F.when(F.col("is_debit"), " (debits only)"),
        F.when(F.col("is_credit"), " (credits only)"),
        _concat_parts(" (the ", F.col("row_limit"), " ", F.col("sort_order"), ")"),
    )


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate literals and columns as strings; the result is null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def _format_transaction_count(count: Column) -> Column:
    return _concat_parts(
        count, F.when(count == 1, " transaction").otherwise(" transactions")
    )


def _format_money(amount: Column) -> Column:
    return _concat_parts(CURRENCY, F.format_number(amount, 2))
