"""Behavioural clusters of users learned from recency, frequency and spend.

Users are described by log-scaled recency, frequency and spend,
standardised, and grouped by Spark ML's distributed k-means (k-means||
initialisation; each iteration is one pass over the users). Cluster ids are
renumbered by the mean spend of their centres, 0 the lowest, so labels are
stable across runs with the same seed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens.operators.profiles import rfm_profile
from renewlens.sources.store import checkpoint_dir

FEATURES = ("log_recency", "log_frequency", "log_monetary")


def rfm_features(clean: DataFrame) -> DataFrame:
    """Per user: recency, frequency, spend and their log1p transforms."""
    return rfm_profile(clean).withColumns(
        {
            "log_recency": F.log1p("recency_days"),
            "log_frequency": F.log1p("frequency"),
            "log_monetary": F.log1p("monetary"),
        }
    )


def rfm_clusters(clean: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Every user with recency, frequency, spend and a learned cluster id 0..k-1."""
    checkpoint_dir(clean.sparkSession)
    users = rfm_features(clean).checkpoint()  # every iteration reads it
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(users)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vectors)
    scaled = scaler.transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="_cluster").fit(scaled)
    assigned = model.transform(scaled).select("msno", "recency_days", "frequency", "monetary", "_cluster")
    # Renumber clusters by the mean spend of their members (a k-row table).
    means = assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_mean"))
    order = means.select(
        "_cluster",
        (F.row_number().over(Window.orderBy("_mean", "_cluster")) - 1).cast("int").alias("cluster"),
    )
    return assigned.join(F.broadcast(order), "_cluster").drop("_cluster")
