"""Cluster creditors by commitment count, total amount and number of spending units supplied."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from spendmart.functions.commitments import has_creditor, is_posted
from spendmart.functions.numbers import money_sum
from spendmart.operators.rows import deduplicate_by_id
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_table

CLUSTERING_FEATURES = ("qtd_empenhos", "total_empenhado", "qtd_unidades")


def creditor_segments(
    spark: SparkSession, source: Source, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each creditor's posted commitment count, total amount, spending unit count and k-means segment.

    The three features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    posted = read_table(spark, source, "empenhos").where(
        is_posted() & has_creditor() & (col("valor") > 0)
    )
    creditors = materialize(
        deduplicate_by_id(posted, "codigocredor", "codigoug", "valor")
        .groupBy(col("codigocredor").alias("documento"))
        .agg(
            count("*").alias("qtd_empenhos"),
            money_sum("valor").alias("total_empenhado"),
            count_distinct("codigoug").alias("qtd_unidades"),
        ),
        "creditors",
    )
    log_features = [log1p(name) for name in CLUSTERING_FEATURES]
    stats = creditors.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return creditors.withColumn("segmento", lit(0))

    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
        if stddev
    ]
    features_df = creditors.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=50, predictionCol="segmento"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
