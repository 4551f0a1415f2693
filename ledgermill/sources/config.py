"""Loaders for settings, bank layouts and mail routes.

These tables configure the deployment and do not grow with the number of accounts. Only a subset is
collected to the driver: the 25 supported settings and the layouts of the banks they list. These are
inlined into the query plan as literals, so applying rules needs no join. Routes remain a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal, null_to_empty, strip
from ledgermill.rules import (
    DEFAULT_LEDGER_NAME,
    HEADER_FIELDS,
    SETTING_NAMES,
    UNKNOWN_BANK,
    IngestRules,
    Settings,
)
from ledgermill.sources.tables import read_table

ALL_BANKS = "all"
MAX_BROADCAST_ROUTE_BYTES = 32 << 20

# Scalar settings, and list settings whose case is preserved.
SINGLE_VALUE_SETTINGS = ("ENV", "COLLECTION_NAME", "COMBINED_FILE")
CASE_SENSITIVE_SETTINGS = ("DATE_FORMAT",)


def parse_keyword_rules(settings: DataFrame) -> DataFrame:
    """Explode list settings into one row per entry, with its 1-based position in the list."""
    list_settings = settings.where(~F.col("setting_name").isin(*SINGLE_VALUE_SETTINGS))
    entries = list_settings.select(
        "setting_name", F.posexplode(_entries()).alias("index", "keyword")
    )
    return entries.select(
        "setting_name", (F.col("index") + 1).alias("list_pos"), "keyword"
    )


def parse_header_aliases(layouts: DataFrame) -> DataFrame:
    """Return one row per distinct lowercase alias of each bank's header fields."""
    return _explode_aliases(layouts).distinct()


def find_layout_problems(layouts: DataFrame) -> DataFrame:
    """Return invalid or incomplete layouts, with the required fields that have no alias."""
    mapped_fields = (
        _explode_aliases(layouts)
        .groupBy("bank_key")
        .agg(F.collect_set("field_name").alias("has"))
    )
    missing_fields = F.array_except(
        F.lit(list(HEADER_FIELDS)), F.coalesce("has", F.array())
    )
    problem = (
        F.when(F.try_parse_json("layout_json").isNull(), "invalid_json")
        .when(_parse_layout_header().isNull(), "no_header")
        .otherwise("missing_fields")
    )
    return (
        layouts.join(mapped_fields, "bank_key", "left")
        .select(
            "bank_key", problem.alias("problem"), missing_fields.alias("missing_fields")
        )
        .where(F.size("missing_fields") > 0)
    )


def load_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Load the keyword lists and the ledger name, which is suffixed with ``_dev`` in development."""
    name = F.col("setting_name")
    value = F.col("setting_value")
    entries = F.when(name.isin(*SINGLE_VALUE_SETTINGS), F.array(value)).otherwise(
        _entries()
    )
    settings_df = (
        read_table(spark, data_dir, "app_settings")
        .dropna()
        .where(name.isin(*SETTING_NAMES))
    )
    lists = dict(settings_df.select(name, entries).collect())
    (environment,) = lists.pop("ENV", [""])
    (ledger_name,) = lists.pop("COLLECTION_NAME", [DEFAULT_LEDGER_NAME])
    return Settings(
        lists,
        f"{ledger_name}_dev" if environment.strip().lower() == "dev" else ledger_name,
    )


def read_layout_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file that maps bank keys to layouts, using the ``bank_layouts`` schema."""
    layouts_by_bank = F.from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(F.explode(layouts_by_bank).alias("bank_key", "layout_json"))


def load_ingest_rules(
    spark: SparkSession, data_dir: str, layout_file: str | None = None
) -> IngestRules:
    """Load the settings, plus the header aliases from ``layout_file`` or ``bank_layouts``."""
    if layout_file:
        layouts_df = read_layout_file(spark, layout_file)
    else:
        layouts_df = read_table(spark, data_dir, "bank_layouts")
    settings = load_settings(spark, data_dir)
    bank_keys = collection_literal(
        [name.split(" ")[0].upper() for name in (*settings.banks, UNKNOWN_BANK)]
    )
    active_layouts = layouts_df.where(F.array_contains(bank_keys, F.col("bank_key")))
    layouts: dict[str, dict[str, list[str]]] = {}
    for bank_key, field_name, alias in _explode_aliases(active_layouts).collect():
        layouts.setdefault(bank_key, {}).setdefault(field_name, []).append(alias)
    return IngestRules(settings, layouts)


def load_routes(
    spark: SparkSession,
    data_dir: str,
    bank: str = ALL_BANKS,
    max_broadcast_bytes: int = MAX_BROADCAST_ROUTE_BYTES,
) -> DataFrame:
    """Load the mail routes for one bank (case-insensitive) or for all banks.

    The size is estimated eagerly. Routes within ``max_broadcast_bytes`` get a broadcast hint;
    otherwise joins shuffle them.
    """
    routes = read_table(spark, data_dir, "mail_routes")
    if bank.lower() != ALL_BANKS:
        routes = routes.where(F.lower("bank") == bank.lower())
    size_bytes = (
        routes.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if not size_bytes and bank.lower() != ALL_BANKS:
        raise ValueError(f"No mail route for bank {bank!r}")
    return F.broadcast(routes) if size_bytes <= max_broadcast_bytes else routes


def _entries() -> Column:
    value = null_to_empty(F.col("setting_value"))
    normalized = F.when(
        F.col("setting_name").isin(*CASE_SENSITIVE_SETTINGS), value
    ).otherwise(F.upper(value))
    return F.array_remove(F.transform(F.split(normalized, ","), strip), "")


def _parse_layout_header() -> Column:
    return F.try_variant_get(
        F.try_parse_json("layout_json"), "$.header", "map<string,variant>"
    )


def _explode_aliases(layouts: DataFrame) -> DataFrame:
    fields = layouts.select(
        "bank_key", F.explode(_parse_layout_header()).alias("field_name", "aliases")
    )
    aliases = fields.withColumn(
        "alias", F.explode(F.col("aliases").try_cast("array<variant>"))
    )
    return aliases.where(F.schema_of_variant("alias") == "STRING").select(
        "bank_key",
        "field_name",
        F.lower(F.col("alias").cast("string")).alias("header_alias"),
    )
