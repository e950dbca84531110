"""Dashboard views. They read the stored tables, so they reflect the fitted tiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.functions.scores import TIER_NAMES
from tillframe.operators import (
    baskets,
    customers,
    features,
    itemsets,
    profiling,
    quality,
    rfm,
    rules,
    sales,
)
from tillframe.plans.customers import read_model, rescore
from tillframe.plans.silver import read_clean_lines
from tillframe.schemas import FEATURES
from tillframe.sources.tables import (
    BASKET_RULES,
    CUSTOMER_SEGMENTS,
    RFM_TABLE,
    SEGMENT_SUMMARY,
    TRANSACTIONS_CONCAT,
)
from tillframe.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Views:
    """Dashboard views, one per public method, in display order. ``tier`` and ``min_lift`` are user-selected filters."""

    warehouse: Warehouse
    tier: str = TIER_NAMES[0]
    min_lift: float = 1.0

    def overview(self) -> DataFrame:
        """Return KPIs for customers, net revenue, tiers and rules. A missing rules table is treated as empty."""
        return profiling.overview_kpis(
            self._customers(), self.warehouse.read_or_empty(BASKET_RULES)
        )

    def layers(self) -> DataFrame:
        """Return the row count, date range and distinct counts of the bronze and silver layers."""
        bronze = quality.overview(self._raw_lines()).select(
            F.lit("bronze").alias("layer"), "*"
        )
        return bronze.unionByName(
            quality.overview(self._lines()).withColumn("layer", F.lit("silver"))
        )

    def missing_values(self) -> DataFrame:
        """Return the null count and percentage for each column of the raw lines."""
        return quality.null_profile(self._raw_lines()).orderBy("column_no")

    def invalid_lines(self) -> DataFrame:
        """Count non-positive quantities, non-positive prices and returns in the raw lines."""
        return quality.count_invalid_lines(self._raw_lines())

    def cleaning_funnel(self) -> DataFrame:
        """Count the raw lines remaining after each cleaning step."""
        return quality.cleaning_funnel(
            self._raw_lines(), self.warehouse.settings.cleaning
        )

    def countries(self) -> DataFrame:
        """Rank countries by net revenue in the raw lines."""
        return sales.country_distribution(self._raw_lines()).orderBy("rank")

    def monthly_trend(self) -> DataFrame:
        """Return purchase revenue and order counts by month."""
        return sales.compute_monthly_trend(self._lines()).orderBy("month_end")

    def season(self) -> DataFrame:
        """Return purchase revenue by month of the year."""
        revenue_by_month = sales.compute_revenue_by_month_of_year(self._lines())
        return revenue_by_month.orderBy(revenue_by_month.columns[0])

    def weekdays(self) -> DataFrame:
        """Return purchase revenue by day of the week."""
        return sales.revenue_by_weekday(self._lines()).orderBy("dow")

    def top_products(self) -> DataFrame:
        """Return the top 20 products by revenue and by quantity."""
        return sales.get_top_products(self._lines(), 20).orderBy("ranked_by", "rank")

    def returns(self) -> DataFrame:
        """Compare returns with purchases by line count and by value."""
        return sales.returns_summary(self._lines())

    def return_rates(self) -> DataFrame:
        """Compute the value of each month's returns as a percentage of its purchases."""
        return sales.compute_monthly_return_rate(self._lines()).orderBy("month_end")

    def pareto_curve(self) -> DataFrame:
        """Rank customers by gross revenue, with the cumulative share of the total."""
        return customers.pareto_curve(customers.customer_totals(self._lines())).orderBy(
            "rank"
        )

    def top_customer_share(self) -> DataFrame:
        """Return the share of gross revenue from the top 20% of customers."""
        return customers.top_customer_share(customers.customer_totals(self._lines()))

    def invoice_sizes(self) -> DataFrame:
        """Return the distinct stock code count and total quantity per purchase invoice."""
        return sales.invoice_sizes(self._lines())

    def order_histograms(self) -> DataFrame:
        """Return histograms of orders per customer and products per invoice."""
        return customers.order_histograms(self._lines()).orderBy("measure", "bin")

    def rfm_histograms(self) -> DataFrame:
        """Return histograms of recency, frequency and monetary value."""
        return rfm.rfm_histograms(self.warehouse.read(RFM_TABLE)).orderBy(
            "measure", "bin"
        )

    def score_counts(self) -> DataFrame:
        """Count customers per quintile score and per rule-based segment."""
        return rfm.compute_score_counts(self.warehouse.read(RFM_TABLE)).orderBy(
            "dimension", "label"
        )

    def customers(self) -> DataFrame:
        """Return each customer with their tier, scores and rule-based segment."""
        return profiling.build_customer_view(
            self._customers(), self.warehouse.read(RFM_TABLE)
        )

    def customer_map(self) -> DataFrame:
        """Project customers onto the first two principal components of the stored model's features."""
        points = read_model(self.warehouse).scaling.apply(self._customers())
        return features.pca_projection(points).drop(*FEATURES)

    def tiers(self) -> DataFrame:
        """Return the summary of each tier."""
        return self.warehouse.read(SEGMENT_SUMMARY).orderBy("tier_rank")

    def tier_shares(self) -> DataFrame:
        """Return each tier's share of customers and of revenue."""
        return profiling.sort_by_tier(
            profiling.compute_shares_long(self._customers()), "measure"
        )

    def tier_scores(self) -> DataFrame:
        """Return each tier's mean R, F and M score."""
        return profiling.sort_by_tier(profiling.compute_score_means(self.customers()))

    def tier_z_profile(self) -> DataFrame:
        """Return each tier's mean RFM values as z-scores across tiers."""
        return profiling.sort_by_tier(profiling.compute_z_profile(self._customers()))

    def tier_boxes(self) -> DataFrame:
        """Return box plot statistics for the RFM values in each tier."""
        return profiling.sort_by_tier(
            profiling.compute_box_stats(self._customers()), "measure"
        )

    def tier_crosstab(self) -> DataFrame:
        """Return a crosstab of tiers by rule-based segment."""
        return profiling.sort_by_tier(
            profiling.build_crosstab(self.customers()), "segment"
        )

    def tier_moves(self) -> DataFrame:
        """Return customers whose tier changes when the stored model scores their refreshed RFM values."""
        return rescore(self.warehouse).where("moved")

    def drilldown(self) -> DataFrame:
        """Return the selected tier's size, means and histograms."""
        return profiling.build_tier_drilldown(self._customers(), self.tier).orderBy(
            "measure", "bin"
        )

    def drilldown_products(self) -> DataFrame:
        """Return the selected tier's top products."""
        return profiling.get_tier_top_products(
            self._lines(), self._customers(), self.tier
        ).orderBy("rank")

    def drilldown_customers(self) -> DataFrame:
        """Return the selected tier's customers, highest value first."""
        return profiling.rank_tier_customers(self.customers(), self.tier).orderBy(
            "rank"
        )

    def basket_stats(self) -> DataFrame:
        """Return the basket count and basket size statistics."""
        return baskets.basket_stats(baskets.basket_entries(self._lines()))

    def top_itemsets(self) -> DataFrame:
        """Return the itemsets that meet the minimum support, most frequent first."""
        entries = baskets.basket_entries(self._lines())
        min_support = self.warehouse.settings.basket.min_support
        return itemsets.rank_itemsets(
            itemsets.mine_frequent_itemsets(entries, min_support)
        ).orderBy("rank")

    def basket_rules(self) -> DataFrame:
        """Return the association rules that meet ``min_lift``, highest lift first."""
        return rules.filter_by_min_lift(
            self.warehouse.read_or_empty(BASKET_RULES), self.min_lift
        ).orderBy("rank")

    def basket_kpis(self) -> DataFrame:
        """Return the count, maximum lift and maximum confidence of the rules that meet ``min_lift``."""
        max_exprs = [
            F.max(metric).alias(f"max_{metric}") for metric in ("lift", "confidence")
        ]
        return self.basket_rules().agg(F.count("*").alias("rule_count"), *max_exprs)

    def _raw_lines(self) -> DataFrame:
        return self.warehouse.read(TRANSACTIONS_CONCAT)

    def _lines(self) -> DataFrame:
        return read_clean_lines(self.warehouse)

    def _customers(self) -> DataFrame:
        return self.warehouse.read(CUSTOMER_SEGMENTS)


VIEWS = {
    name: view
    for name, view in vars(Views).items()
    if callable(view) and not name.startswith("_")
}
