"""Parse raw records into typed columns and validate them against the target schemas."""

from dataclasses import dataclass
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    str_to_map,
    struct,
    substring,
    to_json,
    when,
)

from duebook.functions.dates import parse_date
from duebook.operators.skew import salted_join
from duebook.schemas import CUSTOMERS, DAY, INVOICES, MONEY, PAYMENTS, Field, Layout
from duebook.sources import materialize
from duebook.sources.pages import RECORD_SCHEMAS, explode_page_records


@dataclass(frozen=True)
class FieldMapping:
    """The source field path for a staged column, and the default to use when the field is missing."""

    path: str
    default: str | Decimal | None = None
    is_timestamp: bool = False


TARGET_LAYOUTS: dict[str, Layout] = {
    "Customer": CUSTOMERS,
    "Invoice": INVOICES,
    "Payment": PAYMENTS,
}

FIELD_MAPPINGS = {
    "Customer": {
        "customer_id": FieldMapping("Id"),
        "display_name": FieldMapping("DisplayName", default=""),
        "email": FieldMapping("PrimaryEmailAddr.Address"),
        "city": FieldMapping("BillAddr.City"),
        "country": FieldMapping("BillAddr.Country"),
        "balance": FieldMapping("Balance", default=Decimal(0)),
        "created_date": FieldMapping("MetaData.CreateTime", is_timestamp=True),
    },
    "Invoice": {
        "invoice_id": FieldMapping("Id"),
        "customer_id": FieldMapping("CustomerRef.value", default=""),
        "invoice_date": FieldMapping("TxnDate"),
        "due_date": FieldMapping("DueDate"),
        "amount": FieldMapping("TotalAmt", default=Decimal(0)),
        "balance": FieldMapping("Balance", default=Decimal(0)),
    },
    "Payment": {
        "payment_id": FieldMapping("Id"),
        "customer_id": FieldMapping("CustomerRef.value", default=""),
        "payment_date": FieldMapping("TxnDate"),
        "amount": FieldMapping("TotalAmt", default=Decimal(0)),
        "payment_method": FieldMapping("PaymentMethodRef.name"),
    },
}

# Sort order for the versions of a record; the last version is the current one.
VERSION_COLUMNS = ("fetched_at", "page_id", "record_pos")


def validate_records(pages: DataFrame, *entities: str) -> DataFrame:
    """Parse and validate the records of the given entities (default: all) without a shuffle.

    Returns one row per record and per unreadable page. A record's typed columns are in a struct named
    after its entity, and ``violations`` lists its failed rules, e.g. "Id missing, TxnDate bad_date".
    The rules are derived from the target table's layout. ``content`` holds the body of an unreadable
    page or the raw fields of a rejected record.

    Materialize the result before filtering it, or Spark will parse the JSON again for the filter.
    """
    entities = entities or tuple(TARGET_LAYOUTS)
    values, violations = zip(*map(_parse_record, entities))
    validated = (
        explode_page_records(
            pages, {entity: RECORD_SCHEMAS[entity] for entity in entities}
        ).filter(col("record_pos").isNotNull() | ~col("is_readable"))
        # Use a single projection so that values and rules share each parsed date and amount.
        .withColumns(
            {
                "typed": struct(*values),
                "violations": concat_ws(", ", *chain(*violations)),
            }
        )
    )
    raw_json = coalesce(*map(to_json, entities))
    return validated.select(
        *VERSION_COLUMNS,
        "entity",
        "is_readable",
        coalesce(*(f"{entity}.Id" for entity in entities)).alias("record_id"),
        "typed.*",
        "violations",
        coalesce("unreadable_body", when(col("violations") != "", raw_json)).alias(
            "content"
        ),
    )


def _parse_record(entity: str) -> tuple[Column, list[Column]]:
    """Return a struct of the entity's staged columns and a violation label per rule (null if it passes)."""
    is_entity = col("entity") == entity
    values, violations = [], []
    for name, mapping in FIELD_MAPPINGS[entity].items():
        value, rules = _parse_field(
            col(f"{entity}.{mapping.path}"), mapping, TARGET_LAYOUTS[entity].field(name)
        )
        values.append(value.alias(name))
        violations += [
            when(violated & is_entity, f"{mapping.path} {rule}")
            for rule, violated in rules.items()
        ]
    return struct(*values).alias(entity), violations


def _parse_field(
    raw_value: Column, mapping: FieldMapping, field: Field
) -> tuple[Column, dict[str, Column]]:
    """Return a field's typed value and its violation conditions, keyed by rule name."""
    if field.type == DAY:
        if not field.required:
            raw_value = nullif(raw_value, lit(""))
        # Take a timestamp's date in its own offset, since converting to UTC could change the date.
        value = parse_date(
            substring(raw_value, 1, 10) if mapping.is_timestamp else raw_value
        )
        rules = {"bad_date": raw_value.isNotNull() & value.isNull()}
    elif field.type == MONEY:
        value = raw_value.try_cast(MONEY)
        rules = {"out_of_range": raw_value.isNotNull() & value.isNull()}
    else:
        value = raw_value
        rules = {"too_long": length(raw_value) > field.max_length}

    if mapping.default is not None:
        value = coalesce(value, lit(mapping.default))
    elif field.required:
        rules["missing"] = raw_value.isNull()
    return value, rules


def is_accepted() -> Column:
    """Return a predicate matching the rows of :func:`validate_records` that are valid to load."""
    return col("is_readable") & (col("violations") == "")


def build_quarantine_rows(validated: DataFrame) -> DataFrame:
    """Return the distinct unreadable pages and rejected records, with the rejection reason and raw content."""
    reason = when(col("is_readable"), col("violations")).otherwise("unreadable_page")
    rejected = validated.filter(~is_accepted())
    return rejected.select(
        "page_id", "record_pos", "entity", reason.alias("reason"), "content"
    ).distinct()


def get_record_violations(validated: DataFrame) -> DataFrame:
    """Return one row per record and violated rule, flagging superseded versions of an id as ``repeated_key``."""
    id_cols = ["page_id", "record_pos", "entity", "record_id"]
    # Deduplicate repeated pages first: their rows are identical, so salting cannot spread them across partitions.
    records = materialize(
        validated.select(
            *id_cols, "fetched_at", "is_readable", "violations", "content"
        ).distinct()
    )
    violation = explode(str_to_map("violations", lit(", "), lit(" "))).alias(
        "field_path", "rule_name"
    )
    invalid = records.filter(col("is_readable") & ~is_accepted()).select(
        *id_cols, violation, "content"
    )

    versions = records.filter(col("record_id").isNotNull()).select(
        *id_cols,
        concat_ws("/", "entity", "record_id").alias("key"),
        struct(*VERSION_COLUMNS).alias("version"),
    )
    duplicate_keys = (
        versions.groupBy("key")
        .agg(F.min("version").alias("oldest"), F.max("version").alias("newest"))
        .filter(col("oldest") < col("newest"))
    )
    superseded = (
        salted_join(versions, duplicate_keys, "key", row_id="version")
        .filter(col("version") < col("newest"))
        .select(
            *id_cols,
            lit("Id").alias("field_path"),
            lit("repeated_key").alias("rule_name"),
        )
    )
    return invalid.unionByName(superseded, allowMissingColumns=True)
