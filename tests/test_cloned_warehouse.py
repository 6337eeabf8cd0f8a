"""Tests for copy-on-write warehouse clones."""

from pathlib import Path

import pytest
from duebook.schemas import INVOICES, PAYMENTS, TEXT, Field
from duebook.sources import Table, Warehouse, tables
from tests.helpers import make_df, collect_tuples
from tests.ledgers import payment


@pytest.fixture
def original(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table(PAYMENTS).replace(make_df(spark, PAYMENTS, [payment("a")]))
    return warehouse


def test_writes_to_clone_and_original_are_isolated(spark, original):
    clone = tables.CopyOnWriteWarehouse.scratch(original, PAYMENTS)
    original.table(PAYMENTS).append(make_df(spark, PAYMENTS, [payment("b")]))
    assert (
        clone.has(PAYMENTS)
        and not clone.has(INVOICES)
        and not Path(clone.root).exists()
    )
    assert clone.table(PAYMENTS).replace(make_df(spark, PAYMENTS, [])) == 0
    assert collect_tuples(
        clone.table(PAYMENTS).with_fields(Field("note", TEXT)).read(),
        "payment_id",
        "note",
    ) == [("a", None)]
    clone.table(PAYMENTS).append(make_df(spark, PAYMENTS, [payment("c")]))
    assert collect_tuples(clone.read(PAYMENTS), "payment_id") == [("a",), ("c",)]
    assert collect_tuples(original.read(PAYMENTS), "payment_id") == [("a",), ("b",)]


def test_cloned_table_is_queryable_through_catalog(spark, original):
    tables.CopyOnWriteWarehouse.scratch(original, PAYMENTS).table(PAYMENTS).expose(
        "default.cloned_payments"
    )
    assert collect_tuples(spark.table("default.cloned_payments"), "payment_id") == [
        ("a",)
    ]
