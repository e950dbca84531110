"""Queries for clustering features, K-Means models, value tiers and cluster quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillframe.operators import features, kmeans, segmentation, silhouette, validity
from tillframe.operators.segmentation import PRESET_CENTRES
from tillframe.plans import customers as customer_tables
from tillframe.plans import rebuild
from tillframe.queries import common
from tillframe.queries.rfm import RFM_VALUES_SQL, unpivot_measures_sql
from tillframe.schemas import FEATURES, MEASURES
from tillframe.settings import SCALERS, Clustering
from tillframe.sources import reports, tables

_SIGNED_LOG = "sign(value) * ln(1 + abs(value::DOUBLE))"
_SCALER_FIT_SQL = {
    "standard": """if(min(x) = max(x), min(x), avg(x)) AS middle, if(min(x) = max(x), 0, stddev_pop(x)) AS width""",
    "robust": """quantile_cont(x, 0.5) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS width""",
}
_CENTRES = ", ".join(
    f"({cluster}, {list(centre)}::DOUBLE[])"
    for cluster, centre in enumerate(PRESET_CENTRES)
)
_POINT = f"[{', '.join(FEATURES)}]"

MEANS = ", ".join(
    f"sum({name} * 1000)::DOUBLE / (count(*) * 1000) AS {name}_mean"
    for name in MEASURES
)
Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}_mean) OVER () < max({name}_mean) OVER ()
        THEN ({name}_mean - avg({name}_mean) OVER ()) / stddev_pop({name}_mean) OVER () END AS {name}_z"""
    for name in MEASURES
)


def _scaled_sql(
    scaler: str, log_transform: bool = True, values: str = RFM_VALUES_SQL
) -> str:
    """Build SQL that scales ``values``, one row per customer and measure, fitting on the historical customers."""
    value_expr = _SIGNED_LOG if log_transform else "value::DOUBLE"
    return f"""
SELECT *, ({value_expr} - middle) / if(width = 0, 1, width) AS scaled
FROM ({unpivot_measures_sql(values)})
JOIN (SELECT measure, {_SCALER_FIT_SQL[scaler]} FROM (SELECT measure, {value_expr} AS x FROM ({unpivot_measures_sql(RFM_VALUES_SQL)}))
      GROUP BY measure) USING (measure)
"""


def _features_sql(scaler: str, values: str = RFM_VALUES_SQL) -> str:
    columns = ", ".join(
        f"max(scaled) FILTER (measure = '{name}') AS {name}_scaled" for name in MEASURES
    )
    return f"""
SELECT customer_id, recency, frequency, monetary, {columns} FROM ({_scaled_sql(scaler, values=values)}) GROUP BY ALL
"""


def nearest_cluster_sql(values: str = RFM_VALUES_SQL) -> str:
    """Build SQL that adds a standardised ``point`` and its nearest preset ``cluster`` to each row of ``values``."""
    return f"""
SELECT *, {_POINT} AS point,
       (SELECT first(cluster ORDER BY list_distance(centre, {_POINT}), cluster)
        FROM (VALUES {_CENTRES}) AS centres(cluster, centre)) AS cluster
FROM ({_features_sql("standard", values)})
"""


def _load_standardised_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    customers = common.compute_customer_rfm(spark, sf_dir)
    return features.fit_scaling(customers).apply(customers)


def _assign_preset_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kmeans.assign(_load_standardised_points(spark, sf_dir), PRESET_CENTRES)


def standard_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clustering features: standardised signed logarithms of the RFM values."""
    return _load_standardised_points(spark, sf_dir).select("customer_id", *FEATURES)


STANDARD_FEATURES_SQL = f"SELECT * EXCLUDE (recency, frequency, monetary) FROM ({_features_sql('standard')})"


def robust_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return features robust to outliers: signed logarithms scaled by median and interquartile range."""
    customers = common.compute_customer_rfm(spark, sf_dir)
    return (
        features.fit_scaling(customers, "robust")
        .apply(customers)
        .select("customer_id", *FEATURES)
    )


ROBUST_FEATURES_SQL = (
    f"SELECT * EXCLUDE (recency, frequency, monetary) FROM ({_features_sql('robust')})"
)


def feature_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and standard deviation of the features for each scaling configuration."""
    return features.feature_moments(common.compute_customer_rfm(spark, sf_dir))


FEATURE_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{scaler}' AS scaler, {log_transform} AS log_transform, measure,
               round_even(avg(scaled), 3) + 0 AS mean, round_even(stddev_pop(scaled), 3) AS std
        FROM ({_scaled_sql(scaler, log_transform)}) GROUP BY measure"""
    for scaler in SCALERS
    for log_transform in (True, False)
)


def cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each preset cluster in original units, with the value score that determines its tier."""
    return segmentation.cluster_profile(_assign_preset_clusters(spark, sf_dir))


CLUSTER_PROFILE_SQL = f"""
SELECT cluster,
       ['Champions', 'Loyal', 'Potential', 'At Risk'][row_number() OVER (ORDER BY round(value_score, 12) DESC, cluster)]
           AS cluster_label,
       customers, recency_mean, frequency_mean, monetary_mean, value_score
FROM (SELECT *, {Z_SCORES}, frequency_z + monetary_z - recency_z AS value_score
      FROM (SELECT cluster, count(*) AS customers, {MEANS} FROM ({nearest_cluster_sql()}) GROUP BY cluster))
"""


def assign_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to the nearest of the four preset centres, and to that cluster's tier."""
    return common.assign_preset_tiers(common.clean_lines(spark, sf_dir))


ASSIGN_SEGMENTS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, cluster, cluster_label
FROM ({nearest_cluster_sql()}) JOIN ({CLUSTER_PROFILE_SQL}) USING (cluster)
"""


def cluster_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute inertia and the Davies-Bouldin and Calinski-Harabasz indices of the preset clusters."""
    metrics = validity.cluster_quality(_assign_preset_clusters(spark, sf_dir))
    return metrics.selectExpr(
        "customers", "clusters AS k", "inertia", "davies_bouldin", "calinski_harabasz"
    )


_MEAN_POINT = ", ".join(
    f"if(min({name}) = max({name}), min({name}), avg({name}))" for name in FEATURES
)

CLUSTER_QUALITY_SQL = f"""
WITH points AS ({nearest_cluster_sql()}), clusters AS (
    SELECT cluster, mean, count(*) AS size, avg(list_distance(point, mean)) AS spread,
           sum(list_distance(point, mean) ** 2) AS within_sum,
           size * list_distance(mean, (SELECT [{_MEAN_POINT}] FROM points HAVING count(*) > 0)) ** 2 AS between_sum
    FROM points JOIN (SELECT cluster, [{_MEAN_POINT}] AS mean FROM points GROUP BY cluster) USING (cluster)
    GROUP BY cluster, mean
), likeness AS (
    SELECT max((a.spread + b.spread) / list_distance(a.mean, b.mean)) AS worst
    FROM clusters AS a JOIN clusters AS b ON a.cluster <> b.cluster GROUP BY a.cluster
)
SELECT coalesce(sum(size), 0)::BIGINT AS customers, count(*)::INT AS k, coalesce(sum(within_sum), 0) AS inertia,
       CASE WHEN 2 <= k AND k < customers THEN (SELECT avg(worst) FROM likeness) END AS davies_bouldin,
       CASE WHEN 2 <= k AND k < customers
            THEN sum(between_sum) / (k - 1) / (nullif(inertia, 0) / (customers - k)) END AS calinski_harabasz
FROM clusters
"""


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the preset clusters."""
    return silhouette.compute_exact_silhouette(_assign_preset_clusters(spark, sf_dir))


CLUSTER_SILHOUETTE_SQL = f"""
WITH points AS ({nearest_cluster_sql()}), distances AS (
    SELECT one.customer_id, one.cluster, other.cluster AS other_cluster,
           avg(list_distance(one.point, other.point)) AS distance
    FROM points AS one JOIN points AS other ON one.customer_id <> other.customer_id GROUP BY ALL
), fits AS (
    SELECT cluster, min(distance) FILTER (other_cluster = cluster) AS a,
           min(distance) FILTER (other_cluster <> cluster) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS value
    FROM points LEFT JOIN distances USING (customer_id, cluster) GROUP BY customer_id, cluster
)
SELECT cluster, count(*) AS customers, avg(value) AS silhouette, (SELECT avg(value) FROM fits) AS overall_silhouette
FROM fits GROUP BY cluster
"""


def approx_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate ``cluster_silhouette`` at a cost linear in the number of customers."""
    return silhouette.approx_silhouette(_assign_preset_clusters(spark, sf_dir))


def pca_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project customers onto the first two principal components, with their tiers and explained variance ratios."""
    customers = common.compute_customer_rfm(spark, sf_dir)
    model = segmentation.build_preset_model(customers)
    projected = features.pca_projection(model.scaling.apply(model.score(customers)))
    return projected.select(
        "customer_id", "cluster_label", "pc1", "pc2", "pc1_ratio", "pc2_ratio"
    )


def kmeans_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the four-cluster model with restarts, store it, and describe the stored centres."""
    warehouse = common.create_warehouse(spark, sf_dir)
    customers = common.compute_customer_rfm(spark, sf_dir)
    fitted_model = segmentation.fit_model(customers, warehouse.settings.clustering)
    warehouse.replace(tables.SEGMENT_MODEL, fitted_model.to_table(spark))
    stored_model = customer_tables.read_model(warehouse)
    return kmeans.describe_centres(
        stored_model.scaling.apply(customers), stored_model.centres
    )


def kmeans_refine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warm-start K-Means from the preset centres on the current customers, preserving cluster IDs."""
    points = _load_standardised_points(spark, sf_dir)
    refined_fit = kmeans.refine_centres(points, PRESET_CENTRES)
    return kmeans.describe_centres(points, refined_fit.centres).selectExpr(
        "*", f"{refined_fit.iterations} AS rounds"
    )


def kmeans_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each customer's tier across three random seeds to find unstable assignments."""
    return segmentation.compute_tier_stability(
        common.compute_customer_rfm(spark, sf_dir), seeds=(42, 43, 44)
    )


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate k from 2 to 10 by the elbow method, validity indices and usability, and recommend one."""
    points = _load_standardised_points(spark, sf_dir)
    fits_by_k = kmeans.fit_each_k(points, Clustering().k_range)
    return validity.recommend_cluster_count(
        validity.compare_cluster_counts(points, fits_by_k)
    )


def _fit_segments(
    spark: SparkSession, sf_dir: str, clustering: Clustering
) -> DataFrame:
    warehouse = common.create_warehouse_with_silver(
        spark, sf_dir, clustering=clustering
    )
    rebuild.run(warehouse, "rfm")
    rebuild.run(warehouse, "segment")
    return warehouse.read(tables.CUSTOMER_SEGMENTS)


def job_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the segmentation stage on a stored RFM table, and return the gold table of four value tiers."""
    return _fit_segments(spark, sf_dir, Clustering())


def robust_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment customers into eight finer tiers, using robust scaling to limit the effect of outliers."""
    return _fit_segments(spark, sf_dir, Clustering(k=8, scaler="robust"))


def job_cluster_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the cluster study on a stored RFM table, and return its metrics report for k from 2 to 10."""
    warehouse = common.create_warehouse_with_silver(spark, sf_dir)
    rebuild.run(warehouse, "rfm")
    rebuild.run(warehouse, "cluster_study")
    return warehouse.read_report(reports.K_METRICS)
