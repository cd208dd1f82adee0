"""Customer segments, sales forecasts and a deal-size classifier over the lenient star.

Features are built with DataFrame aggregates; models come from Spark MLlib,
which fits them with distributed passes over the feature rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.star import Star
from starloom.sources.warehouse import stored


def rfm_features(star: Star) -> DataFrame:
    """Per customer: days since the last order (to the latest order date), orders and sales.

    The customers are stored, as models read them many times.
    """
    f = star.fact_ventas
    per = stored(f.groupBy("cliente_id").agg(
        F.max("fecha_key").alias("_last"),
        F.count_distinct("ordernumber").alias("frequency"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("monetary"),
    ), "customer-figures")
    as_date = F.to_date(F.col("_last").cast("string"), "yyyyMMdd")
    latest = per.agg(F.max("_last")).first()[0]
    ref = F.to_date(F.lit(str(latest)), "yyyyMMdd")
    return per.select("cliente_id", F.datediff(ref, as_date).alias("recency_days"), "frequency", "monetary")


def customer_segments(star: Star, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of customers on standardized log recency, frequency and monetary value."""
    rfm = rfm_features(star).withColumns(
        {
            "_r": F.log1p(F.col("recency_days").cast("double")),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    raw = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(rfm)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(raw).transform(raw)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("cliente_id", "recency_days", "frequency", "monetary", "segment")


def monthly_sales_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Next months' sales per product line: a seasonal naive forecast scaled by the recent trend.

    For each line, the forecast for a month is that month's sales a year
    earlier times the ratio of the last twelve months to the twelve before.
    """
    f = star.fact_ventas.join(star.dim_producto.select("producto_key", "productline"), "producto_key", "left")
    m = f.groupBy(
        "productline",
        (F.col("fecha_key") / 10000).cast("int").alias("anio"),
        (F.col("fecha_key") / 100 % 100).cast("int").alias("mes"),
    ).agg(F.sum("sales").cast("double").alias("sales"))
    m = m.withColumn("idx", F.col("anio") * 12 + F.col("mes") - 1)
    last = m.agg(F.max("idx")).first()[0]
    m = m.withColumn("_last", F.lit(last))
    trend = m.groupBy("productline").agg(
        F.sum(F.when(F.col("idx") > F.col("_last") - 12, F.col("sales"))).alias("_recent"),
        F.sum(F.when((F.col("idx") <= F.col("_last") - 12) & (F.col("idx") > F.col("_last") - 24), F.col("sales"))).alias(
            "_prior"
        ),
    )
    lines = m.select("productline", "_last").distinct()
    targets = lines.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "idx", F.col("_last") + F.col("step")
    )
    base = m.select("productline", (F.col("idx") + 12).alias("idx"), F.col("sales").alias("_base"))
    out = targets.join(base, ["productline", "idx"], "left").join(trend, "productline", "left")
    ratio = F.when(F.col("_prior") > 0, F.col("_recent") / F.col("_prior")).otherwise(F.lit(1.0))
    return out.select(
        "productline",
        (F.col("idx") / 12).cast("int").alias("anio"),
        (F.col("idx") % 12 + 1).cast("int").alias("mes"),
        "step",
        (F.coalesce(F.col("_base"), F.lit(0.0)) * ratio).alias("forecast_sales"),
    )


def dealsize_classifier(star: Star, seed: int = 11) -> DataFrame:
    """Train a multinomial logistic regression for deal size and report held-out accuracy.

    Features: log quantity, log unit price and the product line (one-hot).
    Rows split 80/20 by a hash of the grain, so the split is stable. They are
    joined and stored once, as every step of the model reads them again.
    """
    f = star.fact_ventas.join(star.dim_producto.select("producto_key", "productline"), "producto_key", "left")
    rows = stored(f.select(
        "dealsize",
        F.log1p(F.abs(F.coalesce(F.col("quantityordered"), F.lit(0)).cast("double"))).alias("_q"),
        F.log1p(F.abs(F.coalesce(F.col("priceeach"), F.lit(0)).cast("double"))).alias("_p"),
        F.coalesce("productline", F.lit("UNKNOWN")).alias("_line"),
        (F.abs(F.xxhash64("ordernumber", "orderlinenumber")) % 5 == 0).alias("_test"),
    ).where("dealsize <> 'UNKNOWN'"), "dealsize-rows")
    fitted = []
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    for step in (
        StringIndexer(inputCol="dealsize", outputCol="label", handleInvalid="keep"),
        StringIndexer(inputCol="_line", outputCol="_line_i", handleInvalid="keep"),
        OneHotEncoder(inputCol="_line_i", outputCol="_line_v"),
        VectorAssembler(inputCols=["_q", "_p", "_line_v"], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ):
        fitted.append(step.fit(train) if hasattr(step, "fit") else step)
        train, test = fitted[-1].transform(train), fitted[-1].transform(test)
    scored, labels = test, fitted[0].labels
    mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(float(i)), F.lit(lab))])
    per = scored.select(
        "dealsize", mapping[F.col("prediction")].alias("predicted"),
    ).groupBy("dealsize").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted") == F.col("dealsize")).alias("correct"),
    )
    total = Window.partitionBy()
    return per.select(
        "dealsize",
        "test_rows",
        "correct",
        (F.col("correct") / F.col("test_rows")).alias("recall"),
        (F.sum("correct").over(total) / F.sum("test_rows").over(total)).alias("accuracy"),
    )
