"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
FRACTION = DecimalType(5, 4)
DAILY_COST = DecimalType(10, 2)
TEXT = StringType()
DAY = DateType()
STAMP = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column definition, including constraints that Parquet cannot enforce."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """A table's name, key and columns. ``stamp`` names the column holding each row's write timestamp."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    stamp: str | None = None

    @classmethod
    def of(cls, name: str, key: tuple[str, ...], schema: StructType) -> "Layout":
        """Build the layout of a derived table from its DataFrame schema."""
        return cls(
            name, key, tuple(Field(field.name, field.dataType) for field in schema)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


LOADED_AT = Field("loaded_at", STAMP, required=True)

CUSTOMERS = Layout(
    "stg_customers",
    ("customer_id",),
    (
        Field("customer_id", TEXT, 50, required=True),
        Field("display_name", TEXT, 200, required=True),
        Field("email", TEXT, 200),
        Field("city", TEXT, 100),
        Field("country", TEXT, 100),
        Field("balance", MONEY, required=True),
        Field("created_date", DAY),
        LOADED_AT,
    ),
    stamp="loaded_at",
)

INVOICES = Layout(
    "stg_invoices",
    ("invoice_id",),
    (
        Field("invoice_id", TEXT, 50, required=True),
        Field("customer_id", TEXT, 50, required=True),
        Field("invoice_date", DAY, required=True),
        Field("due_date", DAY),
        Field("amount", MONEY, required=True),
        Field("balance", MONEY, required=True),
        Field("status", TEXT, 20, required=True),
        LOADED_AT,
    ),
    stamp="loaded_at",
)

PAYMENTS = Layout(
    "stg_payments",
    ("payment_id",),
    (
        Field("payment_id", TEXT, 50, required=True),
        Field("customer_id", TEXT, 50, required=True),
        Field("payment_date", DAY, required=True),
        Field("amount", MONEY, required=True),
        Field("payment_method", TEXT, 50),
        LOADED_AT,
    ),
    stamp="loaded_at",
)

ACCOUNTS = Layout(
    "coa_mapping",
    ("gl_account",),
    (
        Field("gl_account", TEXT, 20, required=True),
        Field("account_name", TEXT, 200, required=True),
        Field("fs_line_item", TEXT, 100, required=True),
        Field("statement", TEXT, 50, required=True),
        Field("section", TEXT, 100, required=True),
        Field("subsection", TEXT, 100),
        Field("display_order", INT, required=True),
        Field("sign", TEXT, 10, required=True),
        Field("is_working_capital", FLAG, required=True),
        Field("is_non_cash", FLAG, required=True),
        Field("cash_flow_category", TEXT, 50, required=True),
        Field("is_kpi_numerator", FLAG, required=True),
        Field("is_kpi_denominator", FLAG, required=True),
        Field("benchmark_sector", TEXT, 100),
    ),
)

INDICATOR_FIELDS = (
    Field("bank_rate", FRACTION),
    Field("cpi", DecimalType(6, 2)),
    Field("gdp_growth", DecimalType(6, 4)),
    Field("usd_cad", DecimalType(8, 4)),
    Field("sector_index", DecimalType(8, 2)),
    Field("consumer_confidence", DecimalType(6, 2)),
)

MACRO = Layout(
    "macro_indicators",
    ("indicator_date",),
    (Field("indicator_date", DAY, required=True), *INDICATOR_FIELDS, LOADED_AT),
    stamp="loaded_at",
)

PREDICTIONS = Layout(
    "ml_invoice_predictions",
    ("invoice_id",),
    (
        Field("invoice_id", TEXT, 50, required=True),
        Field("customer_id", TEXT, 50, required=True),
        Field("overdue_probability", FRACTION, required=True),
        Field("risk_tier", TEXT, 10, required=True),
        Field("top_risk_factor", TEXT, 200),
        Field("estimated_delay_days", INT),
        Field("implicit_cost_at_current_rate", DAILY_COST),
        Field("scored_at", STAMP, required=True),
    ),
    stamp="scored_at",
)

FORECAST = Layout(
    "ml_revenue_forecast",
    ("forecast_month", "scenario"),
    (
        Field("forecast_month", DAY, required=True),
        Field("forecast_revenue", MONEY, required=True),
        Field("lower_bound", MONEY, required=True),
        Field("upper_bound", MONEY, required=True),
        Field("scenario", TEXT, 20, required=True),
        Field("generated_at", STAMP, required=True),
    ),
    stamp="generated_at",
)

ANOMALY_FLAGS = Layout(
    "ml_anomaly_flags",
    ("invoice_id",),
    (
        Field("invoice_id", TEXT, 50, required=True),
        Field("anomaly_score", DecimalType(8, 4), required=True),
        Field("is_anomaly", FLAG, required=True),
        Field("anomaly_reason", TEXT, 500),
        Field("flagged_at", STAMP, required=True),
    ),
    stamp="flagged_at",
)

MODEL_METADATA = Layout(
    "ml_model_metadata",
    ("model_name",),
    (
        Field("model_name", TEXT, 100, required=True),
        Field("trained_at", STAMP, required=True),
        Field("accuracy", FRACTION),
        Field("auc_roc", FRACTION),
        Field("training_rows", BIGINT),
        Field("feature_count", INT),
        Field("library_version", TEXT, 20),
    ),
    stamp="trained_at",
)

MODEL_REGISTRY = Layout(
    "ml_model_registry",
    ("model_name",),
    (
        Field("model_name", TEXT, 100, required=True),
        Field("details", TEXT),
        Field("updated_at", STAMP, required=True),
    ),
    stamp="updated_at",
)

# Input rejected during a load: an unparseable page (null record_pos) or a record and the rules it violates.
QUARANTINE = Layout(
    "ingest_quarantine",
    ("page_id", "record_pos"),
    (
        Field("page_id", BIGINT, required=True),
        Field("record_pos", INT),
        Field("entity", TEXT, required=True),
        Field("reason", TEXT, required=True),
        Field("content", TEXT),
    ),
)

VIOLATIONS = Layout(
    "ingest_violations",
    ("page_id", "record_pos", "field_path", "rule_name"),
    (
        Field("page_id", BIGINT, required=True),
        Field("record_pos", INT, required=True),
        Field("entity", TEXT, required=True),
        Field("record_id", TEXT),
        Field("field_path", TEXT, required=True),
        Field("rule_name", TEXT, required=True),
        Field("content", TEXT),
    ),
)

# In the feeds below, rows with the same key are exact duplicates.

PAGES = Layout(
    "entity_pages",
    ("page_id",),
    (
        Field("page_id", BIGINT, required=True),
        Field("extract_id", BIGINT, required=True),
        Field("entity", TEXT, required=True),
        Field("start_position", INT, required=True),
        Field("page_size", INT, required=True),
        Field("fetched_at", STAMP, required=True),
        Field("body", TEXT),
    ),
)

RATE_RESPONSES = Layout(
    "rate_responses",
    ("response_id",),
    (
        Field("response_id", BIGINT, required=True),
        Field("fetched_at", STAMP, required=True),
        Field("http_status", INT),
        Field("body", TEXT),
    ),
)

MACRO_UPDATES = Layout(
    "macro_updates",
    ("update_id",),
    (Field("update_id", BIGINT, required=True), *MACRO.fields),
)

PAYMENT_LINKS = Layout(
    "payment_links",
    ("payment_id", "line_num"),
    (
        Field("payment_id", TEXT, required=True),
        Field("line_num", INT, required=True),
        Field("txn_type", TEXT),
        Field("txn_id", TEXT),
        Field("amount", MONEY),
    ),
)

CUSTOMER_PARENTS = Layout(
    "customer_parents",
    ("customer_id",),
    (
        Field("customer_id", TEXT, required=True),
        Field("parent_id", TEXT, required=True),
    ),
)

POSTINGS = Layout(
    "gl_postings",
    ("posting_id",),
    (
        Field("posting_id", BIGINT, required=True),
        Field("gl_account", TEXT),
        Field("posting_date", DAY, required=True),
        Field("amount", MONEY, required=True),
        Field("recorded_at", STAMP, required=True),
    ),
)

MODEL_RUNS = Layout(
    "model_runs",
    ("run_id",),
    (
        Field("run_id", BIGINT, required=True),
        Field("model_name", TEXT, required=True),
        Field("trained_at", STAMP, required=True),
        Field("accuracy", DOUBLE),
        Field("auc_roc", DOUBLE),
        Field("training_rows", INT),
        Field("feature_count", INT),
        Field("library_version", TEXT),
        Field("details", TEXT),
    ),
)

# Unvalidated model outputs written by an external system.
STORED_PREDICTIONS = replace(
    PREDICTIONS,
    name="stored_predictions",
    fields=tuple(
        Field(field.name, MONEY if field.type == DAILY_COST else field.type)
        for field in PREDICTIONS.fields
    ),
)
STORED_FORECAST = replace(
    FORECAST,
    name="stored_forecast",
    fields=tuple(Field(field.name, field.type) for field in FORECAST.fields),
)

INPUT_TABLES = (CUSTOMERS, INVOICES, PAYMENTS, ACCOUNTS, MACRO)
# Only required for settlement, financial statements and customer hierarchies.
OPTIONAL_TABLES = (PAYMENT_LINKS, POSTINGS, CUSTOMER_PARENTS)
MODEL_TABLES = (PREDICTIONS, FORECAST, ANOMALY_FLAGS, MODEL_METADATA)
