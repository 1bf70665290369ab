"""Cluster borrowers into segments by borrowing volume, interest rate and payment behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from lendtally.book import Book
from lendtally.functions.money import sum_amount
from lendtally.models.linear import log1p_amount, clipped_ratio
from lendtally.operators.matching import instalments_with_paid, is_short
from lendtally.period import Period
from lendtally.sources.scratch import materialize


def borrower_profiles(book: Book, as_of: date) -> DataFrame:
    """Return each borrower's loan count, total principal, mean rate and share of underpaid instalments."""
    instalment_counts = (
        instalments_with_paid(book.schedule, book.ledger, Period(None, as_of))
        .groupBy("loan_id")
        .agg(count("*").alias("instalments"), count_if(is_short()).alias("short"))
    )
    return (
        book.loans.join(instalment_counts, "loan_id", "left")
        .groupBy("borrower_company_id")
        .agg(
            count("*").alias("loan_count"),
            sum_amount("principal_amount").alias("total_principal"),
            avg(col("interest_rate_annual").cast("decimal(20,16)"))
            .cast("double")
            .alias("mean_rate"),
            clipped_ratio(F.sum("short"), F.sum("instalments"), otherwise=0.0).alias(
                "short_share"
            ),
        )
    )


def borrower_segments(
    book: Book, as_of: date, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``borrower_profiles`` with a ``segment`` assigned by k-means on the four standardised features."""
    profiles = materialize(borrower_profiles(book, as_of))
    features = [
        log("loan_count"),
        log1p_amount("total_principal"),
        col("mean_rate"),
        col("short_share"),
    ]
    feature_stats = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    features_df = profiles.withColumn("point", array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="segment",
        k=segments,
        seed=seed,
        maxIter=100,
        tol=0.01,
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")
