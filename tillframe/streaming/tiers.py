"""Incremental updates to cluster centres and tiers as deliveries change customers' RFM values.

The model's feature scaling is frozen and cluster IDs are stable, so centres can be compared over time.
Every update adds one row per cluster to a drift table, recording its tier, size and centre shift.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe import schemas
from tillframe.operators import kmeans
from tillframe.operators.segmentation import (
    SegmentModel,
    fit_model,
    build_labelled_model,
)
from tillframe.plans.customers import apply_delivery, read_model, store_customer_values
from tillframe.runtime import checkpoint_with_metrics
from tillframe.sources.tables import CUSTOMER_RFM, Table
from tillframe.sources.warehouse import Warehouse
from tillframe.streaming.running import Job, for_each_batch

LIVE_MODEL = Table("gold", "live_segment_model", schemas.SEGMENT_MODEL)
CLUSTER_DRIFT = Table(
    "gold",
    "cluster_drift",
    "update_no bigint, last_batch_id bigint, cluster int, cluster_label string, recency_centre double, "
    "frequency_centre double, monetary_centre double, customers bigint, inertia double, centre_shift double",
)


def follow_customers(warehouse: Warehouse, feed: DataFrame) -> Job:
    """Merge each micro-batch, refresh its customers' RFM values, and warm-start k-means from the previous centres.

    The first run initialises update 0 from the silver table and the model stored by a rebuild. The model is
    fitted from scratch only if it has no centres because the warehouse had no customers.
    """
    clustering_config = warehouse.settings.clustering
    if warehouse.revised(LIVE_MODEL).latest_revision() < 0:
        _initialise_live_model(warehouse)

    def update_model(batch_df: DataFrame, batch_no: int) -> None:
        batch_df, metrics = checkpoint_with_metrics(
            batch_df, last_batch_id=F.max("batch_id")
        )
        customers = warehouse.revised(CUSTOMER_RFM).read(
            apply_delivery(warehouse, batch_df)
        )
        previous_model = read_live_model(warehouse, update_no=batch_no)
        if previous_model.centres:
            kmeans_result = kmeans.refine_centres(
                previous_model.scaling.apply(customers),
                previous_model.centres,
                clustering_config,
            )
            model = build_labelled_model(
                customers, previous_model.scaling, kmeans_result.centres
            )
        else:
            model = fit_model(customers, clustering_config)
        shifts = list(map(math.dist, previous_model.centres, model.centres))
        _write_model_update(
            warehouse, batch_no + 1, metrics["last_batch_id"], model, customers, shifts
        )

    return [for_each_batch(warehouse, LIVE_MODEL.name, feed, update_model)]


def read_live_model(warehouse: Warehouse, update_no: int | None = None) -> SegmentModel:
    """Read the model as of the given update, defaulting to the latest."""
    return SegmentModel.from_table(warehouse.revised(LIVE_MODEL).read(update_no))


def read_live_tiers(warehouse: Warehouse) -> DataFrame:
    """Return every customer's current RFM values, cluster and tier."""
    return read_live_model(warehouse).score(warehouse.revised(CUSTOMER_RFM).read())


def _initialise_live_model(warehouse: Warehouse) -> None:
    rfm_table = warehouse.revised(CUSTOMER_RFM)
    if rfm_table.latest_revision() < 0:
        store_customer_values(warehouse)
    _write_model_update(
        warehouse, 0, None, read_model(warehouse), rfm_table.read(), shifts=[]
    )


def _write_model_update(
    warehouse: Warehouse,
    update_no: int,
    last_batch_id: int | None,
    model: SegmentModel,
    customers: DataFrame,
    shifts: list[float],
) -> None:
    drift = kmeans.describe_centres(
        model.scaling.apply(customers), model.centres
    ).withColumns(
        {
            "update_no": F.lit(update_no).cast("bigint"),
            "last_batch_id": F.lit(last_batch_id).cast("bigint"),
            "cluster_label": model.tier_of("cluster"),
            "centre_shift": F.get(F.lit(shifts).cast("array<double>"), "cluster"),
        }
    )
    warehouse.revised(CLUSTER_DRIFT).upsert(drift.coalesce(1), update_no)
    warehouse.revised(LIVE_MODEL).replace(model.to_table(warehouse.spark), update_no)
