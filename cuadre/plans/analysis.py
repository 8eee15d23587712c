"""Analysis of returns, products, trends and stock, built on the books of an accounting close."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cuadre.functions.numbers import total
from cuadre.keys import RUN
from cuadre.lazy import step
from cuadre.operators.close import products, returns, stock, trend
from cuadre.operators.close.countries import CountryTable
from cuadre.operators.close.selection import aggregate_per_close, join_close_tables
from cuadre.operators.packages import max_package_rows
from cuadre.operators.skew import GroupOperations, transform_by_group_size
from cuadre.plans.books import Books
from cuadre.sources import feeds


class Analysis(Books):
    """Plan steps for returns, profit per product, trends and stock."""

    @step
    def inspections(self) -> DataFrame:
        return feeds.parse_return_inspections(
            self.table("inspection_rows"), self.tables.glossary
        )

    @step
    def inspected_units(self) -> DataFrame:
        return returns.inspected_units(self.inspections, self.closes)

    @step
    def inspection_summary(self) -> DataFrame:
        return returns.inspection_summary(self.inspected_units)

    @step
    def abnormal_outcomes(self) -> DataFrame:
        return returns.with_outcome(
            self.month_sales.filter("abnormal"), self.inspections, self.tables.glossary
        )

    @step
    def returns_by_status(self) -> DataFrame:
        return returns.returns_by_status(self.month_sales, self.tables.glossary)

    @step
    def stock_outcomes(self) -> DataFrame:
        return returns.stock_outcomes(
            self.month_sales, self.closes, self.tables.glossary
        )

    @step
    def returns_kpis(self) -> DataFrame:
        return join_close_tables(
            returns.with_return_rates(self.order_metrics), self.stock_outcomes
        )

    @step
    def commission_split(self) -> DataFrame:
        return self._split(products.split_commission)

    @step
    def package_shares(self) -> DataFrame:
        return self._split(products.split_commission, products.package_shares)

    @step
    def packages_split(self) -> DataFrame:
        return self._split(products.split_commission, products.split_packages)

    @step
    def exchanges_split(self) -> DataFrame:
        return self._split(
            products.split_commission, products.split_packages, products.split_exchanges
        )

    @step
    def product_sales(self) -> DataFrame:
        """Return the month's sales after the commission, package and exchange splits, with outcome and cost of goods."""
        return self._costed(self.exchanges_split)

    @step
    def cost_of_goods(self) -> DataFrame:
        """Compute the total cost of ``product_sales``, skipping amount allocation because cost does not depend on it."""
        product_rows = self._within_runs(
            self.month_sales, products.without_package_parents
        )
        return aggregate_per_close(
            self.closes, self._costed(product_rows), cogs=total("cogs")
        )

    @step
    def sale_months(self) -> DataFrame:
        return trend.monthly_commission(self.sales, self.matched)

    @step
    def trend(self) -> DataFrame:
        self.keep("sale_months")
        return trend.monthly_trend(self.sale_months)

    @step
    def usable_metrics(self) -> DataFrame:
        return join_close_tables(self.order_metrics, self.usability).filter("usable")

    @step
    def store_comparison(self) -> DataFrame:
        return trend.store_comparison(self.usable_metrics)

    @step
    def trailing_sales(self) -> DataFrame:
        return stock.trailing_sales(
            self.sales,
            stock.latest_snapshot_dates(self.table("stock_rows"), self.closes),
        )

    @step
    def listings(self) -> DataFrame:
        return stock.close_listings(self.table("stock_rows"), self.closes)

    @step
    def sku_stock(self) -> DataFrame:
        return stock.reconcile_stock(
            self.listings, self.trailing_sales, self.month_sales
        )

    @step
    def valued_stock(self) -> DataFrame:
        return stock.with_stock_value(self.sku_stock, self.table("unit_costs"))

    @step
    def stock_worklist(self) -> DataFrame:
        self.keep("sku_stock")
        return stock.stock_worklist(self.sku_stock)

    @step
    def stock_structure(self) -> CountryTable:
        return stock.stock_structure(self.listings, self.trailing_sales)

    def _split(
        self, *transforms: Callable[[DataFrame, GroupOperations], DataFrame]
    ) -> DataFrame:
        self.keep("commission_by_order")
        return self._within_runs(
            products.with_billed_commission(self.month_sales, self.commission_by_order),
            *transforms,
        )

    def _within_runs(
        self,
        sales: DataFrame,
        *transforms: Callable[[DataFrame, GroupOperations], DataFrame],
    ) -> DataFrame:
        def chain(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
            for transform in transforms:
                df = transform(df, group_ops)
            return df

        return transform_by_group_size(
            sales,
            RUN,
            chain,
            census=self.table("order_rows"),
            weight=f"1 + {max_package_rows()}",
        )

    def _costed(self, sales: DataFrame) -> DataFrame:
        classified = returns.with_outcome(sales, self.inspections, self.tables.glossary)
        return products.with_cost_of_goods(classified, self.table("unit_costs"))
