"""Forecasts for the coming year by saved models, and how much same-year features flatter a backtest.

Both work on the panel of sectors: one row for each sector and year.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.operators import windows as W
from breachlens.operators.screen import spread
from breachlens.plans import backtest as B
from breachlens.plans import external as X
from breachlens.plans import features as FE
from breachlens.plans import incidents as I
from breachlens.plans import predictions as P
from breachlens.session import checkpoint_root, scratch_folder

#: Models of the leakage comparison by default.  It fits each twice for every test year, which takes trees some minutes.
COMPARED = ("logistic", "logistic_strong")


def with_next_label(matrix: DataFrame) -> DataFrame:
    """Rows with the label of the segment's following year; NULL where there is none yet."""
    after = matrix.select("segment", (F.col("year") - 1).alias("year"), F.col("label").alias("next_label"))
    return matrix.drop("label").join(after, ["segment", "year"], "left").withColumnRenamed("next_label", "label")


def fit_models(train: DataFrame, features: Sequence[str], out: str,
               models: Sequence[str] = tuple(B.MODELS)) -> dict[str, PipelineModel]:
    """Fit each model on ``train`` (label, features) and save it in ``out/<name>``, with its imputation, scaling and selection."""
    spark = train.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    known = train.agg(*[F.count(F.col(c)).alias(c) for c in features]).first()
    used = [c for c in features if known[c]]
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    if len(counts) < 2:
        raise ValueError("the training years have one class only")
    n = sum(counts.values())
    weight = F.create_map(*[F.lit(v) for label, c in counts.items() for v in (label, n / (2.0 * c))])
    rows = train.select(F.col("label").cast("double").alias("label"), weight[F.col("label")].alias("w"),
                        *[F.col(c).cast("double").alias(c) for c in used])

    def fit(name: str) -> PipelineModel:
        spec = B.MODELS[name]
        select = UnivariateFeatureSelector(featuresCol="scaled", outputCol="features", labelCol="label")
        select.setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(min(spec.k, len(used)))
        steps = [Imputer(strategy="median", inputCols=used, outputCols=[f"{c}_filled" for c in used]),
                 VectorAssembler(inputCols=[f"{c}_filled" for c in used], outputCol="all"),
                 StandardScaler(withMean=True, inputCol="all", outputCol="scaled"), select, spec.build(n)]
        fitted = Pipeline(stages=steps).fit(rows)
        fitted.save(f"{out}/{name}")
        return fitted

    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        return dict(zip(models, pool.map(fit, models)))


def score_rows(rows: DataFrame, saved: str, models: Sequence[str] = tuple(B.MODELS)) -> DataFrame:
    """Probabilities of ``rows`` (segment, year, features) for the year after theirs, by the models saved in ``saved``."""
    numeric = rows.select("segment", "year", *[F.col(c).cast("double").alias(c) for c in rows.columns if c not in ("segment", "year")])
    out = None
    for name in models:
        scored = PipelineModel.load(f"{saved}/{name}").transform(numeric).select(
            F.lit(name).alias("model"), "segment", (F.col("year") + 1).alias("period"), F.lit(None).cast("int").alias("y_true"),
            vector_to_array("probability")[1].alias("y_prob"))
        out = scored if out is None else out.union(scored)
    return out


def next_year_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                       models: Sequence[str] = tuple(B.MODELS)) -> DataFrame:
    """Per sector: the probability of a high crypto share in the coming year, its spread over the models, and the risk tier.

    Models learn from each year's features and the label of the year after.  They
    are saved in ``models`` below ``output_dir``, loaded again, and score each
    sector's latest row; ``scores`` has the probability by each model.
    """
    out = output_dir or scratch_folder(spark, "forecast")
    matrix, features = B.backtest_matrix(spark, base_dir, F.col("sector"))
    fit_models(with_next_label(matrix).where("label is not null"), features, f"{out}/models", models)
    score_rows(FE.latest_rows(matrix).drop("label"), f"{out}/models", models).write.parquet(f"{out}/scores")
    equal = spark.createDataFrame([(m, 1.0) for m in models], "model string, weight double")
    return P.ensemble(spark.read.parquet(f"{out}/scores"), F.broadcast(equal)).drop("y_true").orderBy(F.desc("y_prob"), "segment")


def label_as_of(yearly: DataFrame) -> DataFrame:
    """label = 1 when a segment's flagged share is above the median of its earlier years; no label in its first year."""
    past = yearly.select("segment", F.col("year").alias("_before"), F.col("crypto_fraction").alias("_share"))
    # Pairs of years of one segment, bounded by the calendar.
    medians = yearly.select("segment", "year").join(past, "segment").where("_before < year").groupBy("segment", "year").agg(
        F.median("_share").alias("_median"))
    label = (F.col("crypto_fraction") > F.col("_median")).cast("int")
    return yearly.drop("label").join(medians, ["segment", "year"]).withColumn("label", label).drop("_median")


def feature_sets(yearly: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """(labelled matrix, same-year features, the same features one year earlier).

    ``yearly`` has a row for each segment and year.  The earlier set also has the
    totals that the label is made of: they are known by then.
    """
    same = FE.feature_columns(yearly, FE.TARGET_COLUMNS)
    window = Window.partitionBy("segment").orderBy("year")
    earlier = {f"{c}_before": W.lag_of(c, 1, window) for c in [*same, *FE.TARGET_COLUMNS]}
    return label_as_of(yearly.withColumns(earlier)), same, list(earlier)


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscreened features of each sector and year, and the outside series as they were known: no gap is filled from later years."""
    yearly = FE.with_series_features(FE.yearly_aggregates(I.canonical_table(spark, base_dir).withColumn("segment", F.col("sector"))))
    for frame in X.outside_frames(spark, base_dir):
        # The stress index is scaled by its extremes over all years.  One row per year.
        yearly = yearly.join(F.broadcast(frame.drop("ext_economic_stress")), "year", "left")
    return yearly


def compare_features(yearly: DataFrame, models: Sequence[str] = COMPARED) -> DataFrame:
    """Per model: pooled metrics of two backtests of the same labels, with earlier years' and with same-year features."""
    spark = yearly.sparkSession
    matrix, same, earlier = feature_sets(yearly)
    matrix = FE.written_copy(spark, matrix, "leakage")
    out = None
    for suffix, columns in (("earlier", earlier), ("same_year", same)):
        varied = [r.feature for r in spread(matrix, columns, 0.0).collect() if r.kept]  # one row for each column
        run = B.run_backtest(spark, matrix.select(*FE.KEY, "label", *varied), varied, models)
        scores = P.summary(run.predictions.withColumnRenamed("year", "period")).select(
            "model", *[F.col(m).alias(f"{m}_{suffix}") for m in ("brier", "log_loss", "roc_auc", "average_precision")])
        out = scores if out is None else out.join(scores, "model")
    gain = F.round(F.col("average_precision_same_year") - F.col("average_precision_earlier"), 4)
    return out.withColumn("flattered_by", gain).orderBy("model")


def leakage_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much same-year features flatter the backtest: metrics with and without them, side by side for each model."""
    return compare_features(panel(spark, base_dir))
