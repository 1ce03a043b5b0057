"""Customer segmentation by k-means clustering on category mix."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col

from casetally.domain import BEVERAGES
from casetally.functions.amounts import safe_divide, total, sum_or_zero
from casetally.operators.filters import filter_categories, filter_official_sales
from casetally.sources.tables import Source, Tables, plain_name
from casetally.sources.workspace import materialize

SHARE_COLUMNS = {f"share_{plain_name(category)}": category for category in BEVERAGES}
CUSTOMERS_PER_TASK = 25_000
MAX_TASKS = 4096
SEEDS = range(1, 6)


def _compute_category_shares(sales: DataFrame) -> DataFrame:
    lines = filter_categories(filter_official_sales(sales, "cliente_id")).filter(
        col("hl") > 0
    )
    shares = (
        safe_divide(
            sum_or_zero("hl", col("estratificacion") == category), total("hl")
        ).alias(name)
        for name, category in SHARE_COLUMNS.items()
    )
    return lines.groupBy("cliente_id").agg(*shares)


def _fit_centroids(
    category_shares: DataFrame, num_segments: int
) -> list[tuple[float, ...]]:
    """Fit k-means and return the centroids in a deterministic order."""
    num_customers = category_shares.count()
    if num_customers == 0:
        return [(0.0,) * len(SHARE_COLUMNS)]
    # K-means samples its initial centroids per partition. Partitioning and row order depend only on
    # the data here, so initialization is independent of the Spark cluster and input file splits.
    points = (
        category_shares.groupBy(*SHARE_COLUMNS)
        .count()
        .repartition(
            min(math.ceil(num_customers / CUSTOMERS_PER_TASK), MAX_TASKS),
            *SHARE_COLUMNS,
        )
        .sortWithinPartitions(*SHARE_COLUMNS)
        .select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "count")
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments, weightCol="count", solver="row", initSteps=5, maxIter=200
    )
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        centroids = model.clusterCenters()
        # K-means occasionally produces an empty cluster; if so, retry with the next seed.
        if all(model.summary.clusterSizes[: len(centroids)]):
            break
    return sorted(
        (tuple(centroid.round(12).tolist()) for centroid in centroids), reverse=True
    )


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def customer_mix_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Compute each customer's volume share by beverage category and assign a k-means segment.

    Segments are numbered in descending order of their centroid's beer share.
    """
    category_shares = materialize(
        _compute_category_shares(Tables(spark, source).sales), "category-mixes"
    )
    return category_shares.withColumn(
        "segment", _nearest_centroid(_fit_centroids(category_shares, segments))
    )
