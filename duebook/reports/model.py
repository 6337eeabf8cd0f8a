"""The report data model: its tables and how filters propagate between them."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from duebook.functions.invoices import can_be_at_risk, is_outstanding
from duebook.ledger import statements, views
from duebook.ledger.settlement import invoice_lines
from duebook.reports.filters import ReportFilter
from duebook.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FORECAST,
    INVOICES,
    MODEL_METADATA,
    PAYMENT_LINKS,
    PAYMENTS,
    POSTINGS,
    PREDICTIONS,
)
from duebook.sources import Source, materialize
from duebook.sources.tables import create_empty_df

MODEL_OUTPUTS = (PREDICTIONS, FORECAST, MODEL_METADATA)


@dataclass(frozen=True, eq=False)
class ReportModel:
    """Report tables: invoice detail, monthly sales and cash, the three ML outputs and the chart of accounts.

    Two measures depend on optional tables: days to pay requires ``lines`` (see
    ``ledger.settlement.invoice_lines``) and the current ratio requires ``liquidity`` (see
    ``ledger.statements.current_ratio``).
    """

    as_of: date
    detail: DataFrame
    sales: DataFrame
    cash: DataFrame
    predictions: DataFrame
    forecast: DataFrame
    metadata: DataFrame
    accounts: DataFrame
    lines: DataFrame | None = None
    liquidity: DataFrame | None = None
    pairs: DataFrame | None = None

    @classmethod
    def of(cls, source: Source, as_of: date) -> Self:
        """Build the model from a source's current tables. Missing ML outputs default to empty DataFrames."""
        invoices, customers, payments, accounts = map(
            source.read, (INVOICES, CUSTOMERS, PAYMENTS, ACCOUNTS)
        )
        model = cls(
            as_of,
            views.invoice_detail(invoices, customers, as_of),
            views.sales_summary(invoices, customers),
            views.cash_received(payments),
            *(
                (
                    source.read(schema)
                    if source.has(schema)
                    else create_empty_df(source.spark, schema)
                )
                for schema in MODEL_OUTPUTS
            ),
            accounts,
        )
        if source.has(PAYMENT_LINKS):
            model = replace(
                model, lines=invoice_lines(source.read(PAYMENT_LINKS), payments)
            )
        if source.has(POSTINGS):
            movements = statements.account_movements(source.read(POSTINGS))
            model = replace(
                model, liquidity=statements.current_ratio(movements, accounts)
            )
        return model

    @property
    def aging(self) -> DataFrame:
        return self.detail.filter(is_outstanding()).drop("status")

    @property
    def scored(self) -> DataFrame:
        """Full outer join of invoices and predictions on ``invoice_id``."""
        return self.detail.join(
            with_scored_customer(self.predictions), "invoice_id", "full"
        )

    @property
    def predicted(self) -> DataFrame:
        """Predictions left-joined to their invoices, for the report pages.

        Settled invoices are excluded from the join, so a stale prediction for one has null invoice columns,
        as does a prediction for an unknown customer.
        """
        if self.pairs is not None:
            return self.pairs
        return with_scored_customer(self.predictions).join(
            self.detail.filter(can_be_at_risk()), "invoice_id", "left"
        )

    def with_stored_pairs(self) -> Self:
        """Return a copy with :attr:`predicted` materialized for reuse across visuals."""
        return replace(self, pairs=materialize(self.predicted))

    def invoices_for(self, filters: ReportFilter) -> DataFrame:
        """Return the invoices to filter: only scored invoices when filtering by risk tier, otherwise all."""
        return (
            self.detail
            if filters.tiers is None
            else self.predicted.filter(isnotnull("invoice_date"))
        )

    def forecast_within(self, filters: ReportFilter) -> DataFrame:
        """Filter the forecast by date only, for visuals that select their own scenario."""
        return self.forecast.filter(filters.keeps_date("forecast_month"))

    def sliced(self, filters: ReportFilter) -> Self:
        """Return a filtered copy of the model for row-level visuals.

        Invoices and predictions cross-filter each other. The monthly tables have no status or tier,
        and are matched against the date filter by the first day of the month.
        """
        return replace(
            self,
            detail=self.invoices_for(filters)
            .filter(filters.keeps_invoice())
            .select(self.detail.columns),
            predictions=self.predicted.filter(filters.keeps_invoice())
            .select(with_scored_customer(self.predictions).columns)
            .toDF(*self.predictions.columns),
            sales=self.sales.filter(filters.keeps_date("revenue_month")),
            cash=self.cash.filter(filters.keeps_date("payment_month")),
            forecast=self.forecast.filter(filters.keeps_forecast()),
            pairs=None,
        )


def with_scored_customer(predictions: DataFrame) -> DataFrame:
    """Rename ``customer_id``, since a stored prediction may reference a different customer than its invoice."""
    return predictions.withColumnRenamed("customer_id", "scored_customer_id")
