"""Customer segmentation: cluster customers and label each cluster with a value tier.

The functions that fit or build a model scan ``rfm`` several times, so it should come from a stored
table or a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.functions.numbers import exact_mean, z_score
from tillframe.functions.scores import tier_name
from tillframe.operators import kmeans
from tillframe.operators.features import ScalerModel, fit_scaling
from tillframe.operators.ranking import unpartitioned_window
from tillframe.runtime import create_literal_df
from tillframe.schemas import FEATURES, MEASURES
from tillframe.settings import Clustering

# Predefined centres, as standardised (recency, frequency, monetary), for segmenting without fitting:
# lapsed, new, best and average customers.
PRESET_CENTRES = (
    (1.0, -1.0, -1.0),
    (-1.0, -0.5, 0.0),
    (-1.0, 1.5, 1.5),
    (0.5, 0.5, 0.5),
)


def measure_mean_exprs() -> list[Column]:
    """Return the ``recency_mean``, ``frequency_mean`` and ``monetary_mean`` aggregates in original units."""
    return [exact_mean(name).alias(f"{name}_mean") for name in MEASURES]


def cluster_profile(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, mean RFM values, value score and tier name, assigned by score rank.

    The score adds the z-scores, across clusters, of mean frequency and monetary value and subtracts that
    of mean recency. If a measure is constant, the score is null and tiers are assigned by cluster ID.
    """
    stats_df = clustered_df.groupBy("cluster").agg(
        F.expr("count(*) AS customers"), *measure_mean_exprs()
    )
    recency, frequency, monetary = (
        z_score(f"{name}_mean", unpartitioned_window()) for name in MEASURES
    )
    scored_df = stats_df.withColumn("value_score", frequency + monetary - recency)
    # Round so that scores differing only by floating-point error are treated as ties.
    rank = F.row_number().over(
        unpartitioned_window().orderBy(F.round("value_score", 12).desc(), "cluster")
    )
    return scored_df.select(
        "cluster", tier_name(rank).alias("cluster_label"), *scored_df.columns[1:]
    )


@dataclass(frozen=True)
class SegmentModel:
    """The scaler, cluster centres and tier names used to assign customers to tiers.

    A cluster that was empty when the model was built has no tier name.
    """

    scaling: ScalerModel
    centres: tuple[tuple[float, ...], ...]
    tiers: tuple[str | None, ...]

    def score(self, rfm: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``cluster_label``. This is a plain projection, so it works on streams too."""
        clustered_df = kmeans.assign(self.scaling.apply(rfm), self.centres).drop(
            *FEATURES
        )
        labelled_df = clustered_df.withColumn("cluster_label", self.tier_of("cluster"))
        return labelled_df if self.centres else labelled_df.where(F.lit(False))

    def tier_of(self, cluster_col: str) -> Column:
        """Map a column of cluster IDs to tier names."""
        return F.get(F.lit(list(self.tiers)).cast("array<string>"), cluster_col)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per cluster."""
        scaler_params = (
            self.scaling.log_transform,
            self.scaling.offsets,
            self.scaling.scales,
        )
        rows = [
            (i, tier, centre, *scaler_params)
            for i, (tier, centre) in enumerate(zip(self.tiers, self.centres))
        ]
        return create_literal_df(spark, rows, schemas.SEGMENT_MODEL).coalesce(1)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> SegmentModel:
        """Deserialise a model from the output of ``to_table``."""
        rows = sorted(model_df.collect(), key=lambda row: row.cluster)
        if not rows:
            return cls(
                ScalerModel(False, (0.0,) * len(FEATURES), (1.0,) * len(FEATURES)),
                (),
                (),
            )
        scaler = ScalerModel(
            rows[0].log_transform, tuple(rows[0].offsets), tuple(rows[0].scales)
        )
        return cls(
            scaler,
            tuple(tuple(row.centre) for row in rows),
            tuple(row.cluster_label for row in rows),
        )


def build_labelled_model(
    rfm: DataFrame, scaler: ScalerModel, centres: kmeans.Centres
) -> SegmentModel:
    """Build a model, deriving each tier name from the customers assigned to that centre.

    If ``rfm`` is empty, the model has no clusters and scoring returns no rows.
    """
    profile_df = cluster_profile(kmeans.assign(scaler.apply(rfm), centres))
    labels = dict(profile_df.select("cluster", "cluster_label").collect())
    model_centres = (
        tuple(tuple(map(float, centre)) for centre in centres) if labels else ()
    )
    return SegmentModel(
        scaler,
        model_centres,
        tuple(labels.get(cluster) for cluster in range(len(model_centres))),
    )


def build_preset_model(
    rfm: DataFrame, centres: kmeans.Centres = PRESET_CENTRES
) -> SegmentModel:
    """Build a model from predefined centres, using standardised signed-log RFM features."""
    return build_labelled_model(rfm, fit_scaling(rfm), centres)


def fit_model(rfm: DataFrame, settings: Clustering = Clustering()) -> SegmentModel:
    """Scale the features, fit k-means and label the clusters."""
    (model,) = fit_models(rfm, [settings.seed], settings)
    return model


def fit_models(
    rfm: DataFrame, seeds: Sequence[int], settings: Clustering
) -> list[SegmentModel]:
    """Fit one model per seed, as in ``fit_model``, sharing the passes over the data."""
    scaler = fit_scaling(rfm, settings.scaler, settings.log_transform)
    results = kmeans.fit_many(
        scaler.apply(rfm), [(settings.k, seed) for seed in seeds], settings
    )
    return [build_labelled_model(rfm, scaler, result.centres) for result in results]


def compute_tier_stability(
    rfm: DataFrame, seeds: Sequence[int], settings: Clustering = Clustering()
) -> DataFrame:
    """Return each customer's tier per seed as ``tier_<seed>``, with a ``stable`` flag set if all agree."""
    tier_cols = [f"tier_{seed}" for seed in seeds]
    for tier_col, model in zip(tier_cols, fit_models(rfm, seeds, settings)):
        rfm = model.score(rfm).withColumnRenamed("cluster_label", tier_col)
    return rfm.select(
        "customer_id",
        *tier_cols,
        (F.size(F.array_distinct(F.array(*tier_cols))) == 1).alias("stable"),
    )
