"""CSV reports, written as UTF-8 with a header and RFC 4180 quoting so that labels round-trip unchanged."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.files import get_overwrite_writer
from tillframe.functions.scores import SEGMENT_NAMES
from tillframe.schemas import MONEY

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """A CSV report's name, schema and sort order."""

    name: str
    schema: str
    order_by: tuple[str, ...]

    def write(self, df: DataFrame, reports_dir: str) -> int:
        """Overwrite the report and return its row count.

        A large report is split into part files whose names sort in row order. Nulls are written as empty
        fields and empty strings as a pair of quotes.
        """
        observation = Observation()
        sorted_df = schemas.conform_to_schema(df, self.schema).orderBy(*self.order_by)
        writer = get_overwrite_writer(
            sorted_df.observe(observation, F.count("*").alias("rows"))
        )
        writer.options(**_CSV_OPTIONS).csv(f"{reports_dir}/{self.name}")
        return observation.get["rows"]

    def read(self, spark: SparkSession, reports_dir: str) -> DataFrame:
        """Read the report, failing on headers or values that don't match its schema."""
        # By default, quoted empty strings are also read as null. Use a null sentinel that matches no label.
        strict_options = {
            "mode": "FAILFAST",
            "enforceSchema": False,
            "nullValue": uuid.uuid4().hex,
        }
        reader = spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, **strict_options, multiLine=True
        )
        return reader.csv(f"{reports_dir}/{self.name}")


DATA_QUALITY = Report(
    "data_quality",
    "column_no int, column_name string, null_count bigint, null_pct double",
    ("column_no",),
)
COUNTRY_DISTRIBUTION = Report(
    "country_distribution",
    f"rank int, country string, line_count bigint, revenue {MONEY}, revenue_pct double, top_ten boolean",
    ("rank",),
)
TOP_BY_REVENUE = Report(
    "top20_revenue", f"rank int, description string, revenue {MONEY}", ("rank",)
)
TOP_BY_QUANTITY = Report(
    "top20_quantity", "rank int, description string, units bigint", ("rank",)
)
K_METRICS = Report(
    "k_metrics",
    "k int, inertia double, silhouette double, davies_bouldin double, calinski_harabasz double, "
    "best_silhouette boolean, chosen boolean",
    ("k",),
)
CLUSTER_PROFILE = Report(
    "cluster_profile",
    "cluster int, cluster_label string, customers bigint, recency_mean double, frequency_mean double, "
    "monetary_mean double, value_score double",
    ("cluster",),
)
SEGMENT_SUMMARY = Report("segment_summary", schemas.SEGMENT_SUMMARY, ("tier_rank",))
SEGMENT_CROSSTAB = Report(
    "segment_crosstab",
    ", ".join(
        [
            "cluster_label string, tier_rank int",
            *[f"`{name}` bigint" for name in SEGMENT_NAMES],
        ]
    ),
    ("tier_rank",),
)
TOP_PRODUCTS_PER_SEGMENT = Report(
    "top_products_per_segment",
    "cluster_label string, tier_rank int, rank int, product string, revenue decimal(33,2)",
    ("tier_rank", "rank"),
)
TOP_RULES = Report(
    "top50_rules",
    "rank int, antecedent string, consequent string, support double, confidence double, lift double, "
    "caption string",
    ("rank",),
)
