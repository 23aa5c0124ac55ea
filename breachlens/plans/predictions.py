"""Walk-forward test predictions: pooled metrics, curves, ensemble forecast and tiers.

Input rows are one prediction per (segment, period, model); copies of a row
share its ``prediction_id`` and count once.  Everything here is grouped
aggregation; per-model tables (weights, summaries) are one row per model.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlens.operators import metrics as M
from breachlens.operators.sigmoid import fit_sigmoid
from breachlens.session import scratch_folder, written
from breachlens.sources.tables import read_table

SMOOTH_EPS = 0.05
TEMPERATURE = 2.0


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions with exact copies collapsed (one row per prediction id)."""
    return read_table(spark, base_dir, "fold_predictions").distinct()


def clean_predictions(df: DataFrame) -> DataFrame:
    return df.select("prediction_id", "segment", "period", "model", "fold", "y_true", "y_prob",
                     (F.col("y_prob") >= 0.5).alias("high_risk"))


def consolidated_predictions(spark: SparkSession, base_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write one clean row per prediction with the high-risk flag; return it as read back."""
    out = output_dir or scratch_folder(spark, "predictions")
    clean_predictions(predictions(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def summary(df: DataFrame) -> DataFrame:
    """Pooled metrics per model, rounded to 4 decimals."""
    pm = M.point_metrics(df, ["model"])
    folds = df.groupBy("model").agg(F.count_distinct("fold").alias("n_folds"))
    rank = M.ranking_metrics(M.score_counts(df, ["model"]), ["model"])
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    j = pm.join(rank, "model").join(folds, "model")
    return j.select(
        "model", F.round("brier", 4).alias("brier"), F.round("log_loss", 4).alias("log_loss"),
        F.when(both, F.round("roc_auc", 4)).alias("roc_auc"),
        F.when(both, F.round("average_precision", 4)).alias("average_precision"),
        "n_pos", "n_neg", "n_folds", (~both).alias("one_class"))


def model_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the pooled per-model summary table and return it sorted by Brier score."""
    out = output_dir or scratch_folder(spark, "summary")
    summary(predictions(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).orderBy(F.asc_nulls_last("brier"), "model")


def fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of each model on each fold, pooled over segments."""
    df = predictions(spark, base_dir)
    g = ["model", "fold"]
    pm = M.point_metrics(df, g)
    rank = M.ranking_metrics(M.score_counts(df, g), g)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return pm.join(rank, g).select(
        "model", "fold", "n", "brier", F.when(both, F.col("log_loss")).alias("log_loss"),
        F.when(both, F.col("roc_auc")).alias("roc_auc"),
        F.when(both, F.col("average_precision")).alias("average_precision"))


def segment_brier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brier score of each model within each segment."""
    pm = M.point_metrics(predictions(spark, base_dir), ["segment", "model"])
    return pm.select("segment", "model", "n", "brier", "n_pos")


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall per model at every distinct probability threshold."""
    r = M.ranked(M.score_counts(predictions(spark, base_dir), ["model"]), ["model"])
    r = r.where(F.col("P") > 0)
    return r.select("model", F.col("score").alias("threshold"), "tp", "fp",
                    (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    (F.col("tp") / F.col("P")).alias("recall"))


def calibration_curve(spark: SparkSession, base_dir: str, max_bins: int = 5) -> DataFrame:
    """Observed positive rate against mean probability in equal-width bins per model.

    A model with P positives gets min(``max_bins``, P) bins; models with fewer
    than 2 positives have no curve.  A value on a bin edge goes to the lower bin.
    """
    df = predictions(spark, base_dir)
    k = df.groupBy("model").agg(F.least(F.sum("y_true"), F.lit(max_bins)).alias("k"))
    k = k.where(F.col("k") >= 2)
    j = df.join(k, "model")
    b = F.least(F.greatest(F.ceil(F.col("y_prob") * F.col("k")) - 1, F.lit(0)), F.col("k") - 1)
    return j.groupBy("model", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_true").alias("frac_pos"), F.avg("y_prob").alias("mean_prob"))


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """All four confusion cells per model at ``threshold``, zero when empty."""
    df = predictions(spark, base_dir)
    pred = (F.col("y_prob") >= threshold).cast("int")
    cells = [(t, p) for t in (0, 1) for p in (0, 1)]
    agg = df.groupBy("model").agg(*[F.count_if((F.col("y_true") == t) & (pred == p)).alias(f"c{t}{p}")
                                    for t, p in cells])
    rows = F.inline(F.array(*[F.struct(F.lit(t).alias("y_true"), F.lit(p).alias("predicted"),
                                       F.col(f"c{t}{p}").alias("n")) for t, p in cells]))
    return agg.select("model", rows)


def probability_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted probability per model and period beside the observed rate."""
    return predictions(spark, base_dir).groupBy("model", "period").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_prob").alias("mean_prob"),
        F.avg("y_true").alias("pos_rate"), F.max("y_true").alias("any_pos"))


def weights(df: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(model, ap, weight): pooled average precision (0.5 with one class only) and
    its softmax weight at ``temperature``.  One row per model."""
    counts = M.score_counts(df, ["model"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    rank = M.ranking_metrics(counts, ["model"]).join(totals, "model")
    ap = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("average_precision")).otherwise(F.lit(0.5))
    per_model = rank.select("model", ap.alias("ap"))
    # One row per model: the softmax window spans the model list only.
    e = F.exp(F.col("ap") / temperature)
    return per_model.select("model", "ap", (e / F.sum(e).over(Window.partitionBy())).alias("weight"))


def ensemble_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: pooled average precision and its softmax weight at temperature 2."""
    return weights(predictions(spark, base_dir))


def ensemble(df: DataFrame, w: DataFrame) -> DataFrame:
    """Weighted ensemble per (segment, period) with spread, tier and reliability.

    First combined per (segment, period, model), then per (segment, period):
    two plain aggregations, no distinct-count expansion.
    """
    j = df.join(w.select("model", "weight"), "model")
    per_model = j.groupBy("segment", "period", "model").agg(
        F.sum(F.col("weight") * F.col("y_prob")).alias("_wp"), F.sum("weight").alias("_w"),
        F.min("y_prob").alias("_lo"), F.max("y_prob").alias("_hi"), F.max("y_true").alias("_y"))
    per_unit = per_model.groupBy("segment", "period").agg(
        F.max("_y").alias("y_true"), (F.sum("_wp") / F.sum("_w")).alias("_p"),
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.count(F.lit(1)).alias("n_models"))
    out = per_unit.select(
        "segment", "period", "y_true", F.round("_p", 4).alias("y_prob"),
        F.round("_lo", 4).alias("y_prob_lo"), F.round("_hi", 4).alias("y_prob_hi"), "n_models")
    out = out.withColumn("ci_width", F.round(F.col("y_prob_hi") - F.col("y_prob_lo"), 4))
    return out.withColumns({"tier": M.risk_tier(F.col("y_prob")),
                            "reliable": F.col("ci_width") < 0.40})


def _weights_table(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    """Write the per-model weights and return them; Spark knows the written table's size."""
    weights(df).write.mode("overwrite").parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


def ensemble_forecast(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-model weight table and the forecast table; return the forecast."""
    out = output_dir or scratch_folder(spark, "ensemble")
    df = predictions(spark, base_dir)
    ensemble(df, _weights_table(spark, df, out)).write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def _ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    df = predictions(spark, base_dir)
    return ensemble(df, weights(df))


def tier_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and share of ensemble forecasts in each risk tier, all four present."""
    e = _ensemble(spark, base_dir)
    agg = e.agg(F.count(F.lit(1)).alias("_all"),
                *[F.count_if(F.col("tier") == t).alias(f"t{i}") for i, t in enumerate(M.TIERS)])
    rows = F.inline(F.array(*[F.struct(F.lit(t).alias("tier"), F.col(f"t{i}").alias("n"),
                                       (F.col(f"t{i}") / F.col("_all")).alias("share"))
                              for i, t in enumerate(M.TIERS)]))
    return agg.select(rows)


def last_n_periods(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent ensemble forecasts per segment, newest first."""
    e = _ensemble(spark, base_dir)
    rec = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("period")))
    return (e.select("segment", "period", rec.alias("recency"), "y_prob", "tier")
            .where(F.col("recency") <= n))


def best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model with the highest pooled average precision; ties to the first name."""
    df = predictions(spark, base_dir)
    counts = M.score_counts(df, ["model"])
    totals = counts.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    rank = M.ranking_metrics(counts, ["model"]).join(totals, "model")
    rank = rank.where((F.col("P") > 0) & (F.col("N") > 0))
    best = rank.agg(F.min(F.struct((-F.col("average_precision")).alias("k"), "model")).alias("b"))
    return best.select(F.col("b.model").alias("model"), (-F.col("b.k")).alias("ap")).where(
        F.col("model").isNotNull())


def anova_f(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA F statistic of each model's probability between the true classes."""
    df = predictions(spark, base_dir)
    g = df.groupBy("model", "y_true").agg(
        F.count(F.lit(1)).alias("ng"), F.avg("y_prob").alias("mg"),
        (F.var_pop("y_prob") * F.count(F.lit(1))).alias("ssw_g"))
    per = g.groupBy("model").agg(
        F.sum("ng").alias("n"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("ng") * F.col("mg")) / F.sum("ng")).alias("mean"),
        F.sum("ssw_g").alias("ssw"),
        F.collect_list(F.struct("ng", "mg")).alias("groups"))
    ssb = F.aggregate("groups", F.lit(0.0),
                      lambda acc, x: acc + x["ng"] * F.pow(x["mg"] - F.col("mean"), 2))
    f = (ssb / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k")))
    return per.select("model", "n", F.when((F.col("k") >= 2) & (F.col("ssw") > 0), f).alias("f_stat"))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weight per model and class present: n / (2 n_class)."""
    g = predictions(spark, base_dir).groupBy("model", "y_true").agg(F.count(F.lit(1)).alias("n_class"))
    n = F.sum("n_class").over(Window.partitionBy("model"))
    return g.select("model", "y_true", "n_class", (n / (2 * F.col("n_class"))).alias("weight"))


def label_smoothing(spark: SparkSession, base_dir: str, eps: float = SMOOTH_EPS) -> DataFrame:
    """Test probabilities shrunk toward the segment's base rate of earlier periods.

    The base rate is the mean outcome over the segment's distinct earlier
    periods (one value per period), so it uses no outcome at or after the
    predicted period.  Rows without an earlier period are left out.
    """
    df = predictions(spark, base_dir)
    units = df.groupBy("segment", "period").agg(F.max("y_true").alias("_y"))
    w = Window.partitionBy("segment").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    base = units.select("segment", "period", F.avg("_y").over(w).alias("base"))
    j = df.join(base, ["segment", "period"]).where(F.col("base").isNotNull())
    return j.select("prediction_id", "base",
                    ((1 - eps) * F.col("y_prob") + eps * F.col("base")).alias("smoothed"))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative segment-periods and their rates."""
    units = predictions(spark, base_dir).groupBy("segment", "period").agg(F.max("y_true").alias("y_true"))
    g = units.groupBy("y_true").agg(F.count(F.lit(1)).alias("n"))
    return g.select("y_true", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("rate"))


def expanding_avg_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision per model over all its predictions up to each period.

    Counts per (model, period, score) are expanded to every cut-off period at
    or after their own; the cut-off list is the distinct periods, a calendar-
    bounded table that is broadcast for the range condition.
    """
    df = predictions(spark, base_dir)
    counts = M.score_counts(df, ["model", "period"])
    cuts = df.select(F.col("period").alias("cut")).distinct()
    expanded = counts.join(F.broadcast(cuts), F.col("period") <= F.col("cut"))
    per_cut = expanded.groupBy("model", "cut", "score").agg(F.sum("pos").alias("pos"),
                                                            F.sum("neg").alias("neg"))
    rank = M.ranking_metrics(per_cut, ["model", "cut"])
    n = per_cut.groupBy("model", "cut").agg((F.sum("pos") + F.sum("neg")).cast("bigint").alias("n_rows"))
    return rank.join(n, ["model", "cut"]).select(
        "model", F.col("cut").alias("period"), "n_rows", "average_precision").withColumnRenamed(
        "average_precision", "ap")


def platt_scaling(spark: SparkSession, base_dir: str, max_iter: int = 100,
                  tol: float = 1e-12) -> DataFrame:
    """Per model, the sigmoid 1 / (1 + exp(a p + b)) fitted to outcomes with Platt's
    smoothed targets, by Newton's method on grouped sufficient statistics.

    Each iteration is one aggregation over the (model, score, label) count
    table, so the fit is distributed however many predictions there are; the
    driver only holds two parameters per model.
    """
    df = predictions(spark, base_dir)
    fitted = fit_sigmoid(df.select(F.col("model").alias("g"), F.col("y_prob").alias("x"),
                                   F.col("y_true").alias("y")), max_iter=max_iter, tol=tol)
    rows = [(m, a, b, n) for m, (a, b, n) in sorted(fitted.items())]
    return spark.createDataFrame(rows, "model string, a double, b double, n bigint")


def weights_as_of(df: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """(model, period, w): each model's ensemble weight for a period, from its predictions of earlier periods only.

    A model whose earlier predictions have one class, or that has none, counts
    with an average precision of 0.5.  Weights are not scaled to a sum of one.
    """
    periods = df.select("period").distinct()
    counts = M.score_counts(df, ["model", "period"]).withColumnRenamed("period", "seen")
    # One row for each period: a calendar-bounded range join.
    earlier = counts.join(F.broadcast(periods), F.col("seen") < F.col("period")).groupBy("model", "period", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    rank = M.ranking_metrics(earlier, ["model", "period"])
    known = rank.where("roc_auc is not null").select("model", "period", "average_precision")
    every = df.select("model").distinct().crossJoin(F.broadcast(periods))  # models x periods
    ap = F.coalesce("average_precision", F.lit(0.5))
    return every.join(known, ["model", "period"], "left").select("model", "period", F.exp(ap / temperature).alias("w"))


def forecasts_as_of(df: DataFrame) -> DataFrame:
    """(forecaster, segment, period, y, p) for every period after the first.

    Forecasters are the models, ``ensemble`` (weighted by what the models did in
    earlier periods) and ``base_rate`` (the share of positive cases so far).
    """
    cases = df.groupBy("segment", "period", "model").agg(F.avg("y_prob").alias("p"), F.max("y_true").alias("y"))
    cases = written(cases.withColumn("y", F.max("y").over(Window.partitionBy("segment", "period"))), "cases")
    units = cases.groupBy("segment", "period").agg(F.max("y").alias("y"))
    # One row for each period, bounded by the calendar.
    totals = units.groupBy("period").agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    rates = totals.select("period", (F.sum("pos").over(before) / F.sum("n").over(before)).alias("p")).where("p is not null")
    later = cases.join(F.broadcast(rates.select("period")), "period")
    weighted = later.join(F.broadcast(weights_as_of(df)), ["model", "period"]).groupBy("segment", "period").agg(
        F.max("y").alias("y"), (F.sum(F.col("w") * F.col("p")) / F.sum("w")).alias("p"))
    columns = ["forecaster", "segment", "period", "y", "p"]
    return (later.withColumnRenamed("model", "forecaster").select(columns)
            .union(weighted.withColumn("forecaster", F.lit("ensemble")).select(columns))
            .union(units.join(F.broadcast(rates), "period").withColumn("forecaster", F.lit("base_rate")).select(columns)))


def skill(forecasts: DataFrame) -> DataFrame:
    """Per forecaster: cases, Brier score, and by what share that is better than the base rate's."""
    scores = forecasts.groupBy("forecaster").agg(F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"))
    # One row for each forecaster.
    base = F.max(F.when(F.col("forecaster") == "base_rate", F.col("brier"))).over(Window.partitionBy())
    return scores.select("forecaster", "n", "brier", F.when(base > 0, 1 - F.col("brier") / base).alias("skill"))


def ensemble_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the ensemble beats its single models and the base rate, with nothing learned from later periods."""
    return skill(forecasts_as_of(predictions(spark, base_dir)))
