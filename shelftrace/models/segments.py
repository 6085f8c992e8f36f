"""Product segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import signed_log
from shelftrace.models.forest import repartition_deterministically
from shelftrace.models.linear import compute_moments
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.plans.features import UNITS_SOLD
from shelftrace.plans.sightings import PRODUCT
from shelftrace.scratch import materialize_checkpoint
from shelftrace.sources.store import Store

SEGMENT_FEATURES = (UNITS_SOLD, "price_new", "price_change_rate", "review_count")
NUM_SEGMENTS = 6
KMEANS_SETTINGS = {"maxIter": 100, "tol": 1e-3, "seed": 7}


def segment_products(
    features_df: DataFrame, output_store: Store, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each product to a segment by clustering on ``SEGMENT_FEATURES``.

    Features are signed-log transformed, then standardized so that they carry equal weight. Saves the
    ``segment_centres`` table with each segment's size and centroid (the mean of its standardized features).
    """
    log_features_df = materialize_checkpoint(
        features_df.select(
            PRODUCT, *(signed_log(F.col(name)).alias(name) for name in SEGMENT_FEATURES)
        )
    )
    moments = compute_moments(log_features_df, SEGMENT_FEATURES)
    if moments is None:
        return create_local_dataframe(
            output_store.spark,
            [],
            "product_id bigint, segment_id int, segment_size bigint",
        )

    standardized_df = repartition_deterministically(
        log_features_df, PRODUCT
    ).withColumns({name: moments.standardized(name) for name in SEGMENT_FEATURES})
    vectors_df = materialize_checkpoint(
        standardized_df.withColumn(
            "features", array_to_vector(F.array(*SEGMENT_FEATURES))
        )
    )
    if any(map(moments.varies, SEGMENT_FEATURES)):
        clustered_df = (
            KMeans(k=num_segments, predictionCol="segment_id", **KMEANS_SETTINGS)
            .fit(vectors_df)
            .transform(vectors_df)
        )
    else:
        # MLlib cannot cluster a single distinct point.
        clustered_df = vectors_df.withColumn("segment_id", F.lit(0))

    mean_exprs = (F.avg(name).alias(name) for name in SEGMENT_FEATURES)
    centroids_df = clustered_df.groupBy("segment_id").agg(
        F.count("*").alias("segment_size"), *mean_exprs
    )
    sizes_df = (
        output_store.save(segment_centres=centroids_df)
        .read("segment_centres")
        .select("segment_id", "segment_size")
    )
    # Safe to broadcast: one row per segment.
    return clustered_df.join(F.broadcast(sizes_df), "segment_id").select(
        PRODUCT, "segment_id", "segment_size"
    )
