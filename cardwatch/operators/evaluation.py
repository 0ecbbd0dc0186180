"""Metrics, reports and parity checks for any score column.

Metric ratios are rounded exactly from counts; ROC AUC comes from
per-score class counts (ties count half) and a range-partitioned running
total, so no step needs the whole held-out set in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.functions import decide, outcome
from cardwatch.functions.arith import ratio_half_up
from cardwatch.operators.sampling import preceding_total

METRIC_THRESHOLD = 0.5
METRIC_COLUMNS = ["recall", "precision", "f1", "roc_auc", "accuracy"]


def score_totals(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud",
                 threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """One row of what the metrics need, from one pass over the scored rows.

    ``u2`` = 2 x (Mann-Whitney U), ``pos``, ``neg``: AUC = u2 / (2 pos neg).
    ``tp``, ``fp``, ``fn``, ``tn``: rows by label and side of the threshold.
    """
    per_score = scored.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                          F.count_if(F.col(label) == 0).alias("neg"))
    ranked = preceding_total(per_score, [F.col(score).asc()], F.col("neg"), out="neg_below")
    big, s = "decimal(38,0)", F.col(score)
    return ranked.agg(
        F.sum(F.col("pos").cast(big) * (F.lit(2) * F.col("neg_below") + F.col("neg")).cast(big)).alias("u2"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        *[F.coalesce(F.sum(F.when(side, F.col(of))), F.lit(0)).alias(name) for name, side, of in (
            ("tp", s >= threshold, "pos"), ("fp", s >= threshold, "neg"), ("fn", s < threshold, "pos"), ("tn", s < threshold, "neg"))])


def evaluate(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud",
             threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """Recall, precision, F1, ROC AUC and accuracy (4 places); each NULL
    when its denominator is 0."""
    c = score_totals(scored, score, label, threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    f1_defined = (tp + fn > 0) & (tp + fp > 0) & (tp > 0)
    return c.select(
        ratio_half_up(tp, tp + fn, 4).alias("recall"),
        ratio_half_up(tp, tp + fp, 4).alias("precision"),
        F.when(f1_defined, ratio_half_up(F.lit(2) * tp, F.lit(2) * tp + fp + fn, 4)).alias("f1"),
        ratio_half_up(F.col("u2"), F.lit(2).cast("decimal(38,0)") * F.col("pos").cast("decimal(38,0)")
                      * F.col("neg").cast("decimal(38,0)"), 4).alias("roc_auc"),
        ratio_half_up(tp + tn, tp + tn + fp + fn, 4).alias("accuracy"))


def roc_curve(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud") -> DataFrame:
    """The ROC curve: for each distinct score, the shares of frauds and of legitimate rows that score at least as high.

    Returns threshold, true_positive_rate and false_positive_rate (NULL where
    there are no such rows at all), and the transactions, frauds and legitimate
    rows with exactly that score. Rows without a score have one row, without rates.
    """
    y, order = F.col(label), [F.col("threshold").desc_nulls_last()]
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(y == 1).alias("frauds"), F.count_if(y == 0).alias("legitimate"))
    for kind in ("frauds", "legitimate"):
        per_score = preceding_total(per_score, order, F.col(kind), out=f"{kind}_above")
    rate = lambda kind: F.when(F.col("threshold").isNotNull(), F.try_divide(
        (F.col(f"{kind}_above") + F.col(kind)).cast("double"), per_score.agg(F.sum(kind)).scalar().cast("double")))
    return per_score.select("threshold", rate("frauds").alias("true_positive_rate"), rate("legitimate").alias("false_positive_rate"),
                            "transactions", "frauds", "legitimate")


def decision_bands(curve: DataFrame, block_rate: float = 0.005, review_rate: float = 0.05) -> DataFrame:
    """Which scores to block, review and approve, so that few legitimate transactions are stopped.

    ``curve`` is what ``roc_curve`` returns. Each band begins at the smallest
    score whose false positive rate is within its limit; without one, or
    without legitimate rows, the band has no from_score and is empty. Always
    three rows: band, from_score, transactions and frauds in the band.
    """
    score = F.col("threshold")
    start = {band: curve.agg(F.min(F.when(F.col("false_positive_rate") <= limit, score))).scalar()
             for band, limit in (("block", block_rate), ("review", review_rate))}
    placed = curve.withColumn("band", F.when(score >= start["block"], "block").when(score >= start["review"], "review").otherwise("approve"))
    total = lambda band, of: F.coalesce(F.sum(F.when(F.col("band") == band, F.col(of))), F.lit(0))
    sums = placed.agg(*[F.struct(total(band, "transactions").alias("transactions"), total(band, "frauds").alias("frauds")).alias(band)
                        for band in ("block", "review", "approve")])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(band).alias("band"), start.get(band, F.lit(None)).cast("double").alias("from_score"),
                 F.col(band)["transactions"].alias("transactions"), F.col(band)["frauds"].alias("frauds"))
        for band in ("block", "review", "approve")])))


def evaluate_by(scored: DataFrame, group: str, score: str = "fraud_score", label: str = "is_fraud",
                threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """The metrics of ``evaluate`` for each value of ``group``, with its ``rows``, ``labelled`` and ``frauds``.

    Rows without a label only count as rows. All groups are ranked in one global
    order by group and score; what the groups before hold is then taken off.
    """
    big, s, y = "decimal(38,0)", F.col(score), F.col(label)
    per_score = scored.groupBy(group, score).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    ranked = preceding_total(per_score, [F.col(group).asc(), s.asc()], F.col("neg"), out="neg_before")
    hit = s >= threshold
    c = (ranked.groupBy(group).agg(
            F.sum("rows").alias("rows"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.min("neg_before").alias("offset"),
            F.sum(F.col("pos").cast(big) * (F.lit(2) * F.col("neg_before") + F.col("neg")).cast(big)).alias("u2"),
            F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"), F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"))
         .withColumn("u2", F.col("u2") - F.lit(2) * F.col("pos").cast(big) * F.col("offset").cast(big)))
    tp, fp, pos, neg = (F.col(x) for x in ("tp", "fp", "pos", "neg"))
    return c.select(
        group, "rows", (pos + neg).alias("labelled"), pos.alias("frauds"),
        ratio_half_up(tp, pos, 4).alias("recall"), ratio_half_up(tp, tp + fp, 4).alias("precision"),
        F.when(tp > 0, ratio_half_up(F.lit(2) * tp, pos + tp + fp, 4)).alias("f1"),
        ratio_half_up(F.col("u2"), F.lit(2).cast(big) * pos.cast(big) * neg.cast(big), 4).alias("roc_auc"),
        ratio_half_up(tp + neg - fp, pos + neg, 4).alias("accuracy"))


def live_report(scored: DataFrame, labels: DataFrame, now) -> DataFrame:
    """Metrics month by month of transactions scored live, with the labels that have arrived by ``now``.

    ``scored`` has one row per transaction (transaction_id, processed_at,
    fraud_score), ``labels`` any number (transaction_id, is_fraud, arrived_at):
    a transaction is a fraud if one label so far says so. Without a label it
    counts as a transaction and in no metric. Months are those of processed_at, in UTC.
    """
    known = (labels.where((F.col("arrived_at") <= now) & F.col("is_fraud").isin(0, 1) & F.col("transaction_id").isNotNull())
             .groupBy("transaction_id").agg(F.max("is_fraud").alias("is_fraud")))
    rows = scored.select("transaction_id", "fraud_score", F.trunc("processed_at", "month").alias("month")).join(known, "transaction_id", "left")
    return evaluate_by(rows, "month").withColumnRenamed("rows", "transactions").orderBy("month")


def compare_models(scored_by_name: dict, score: str = "fraud_score", label: str = "is_fraud",
                   threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """One row of metrics per model, ordered by model name."""
    rows = [evaluate(df, score, label, threshold).select(F.lit(name).alias("model"), *METRIC_COLUMNS)
            for name, df in scored_by_name.items()]
    return reduce(DataFrame.unionByName, rows).orderBy("model")


def confusion_matrix(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud",
                     threshold: float = METRIC_THRESHOLD) -> DataFrame:
    """Per true label present: rows predicted 0 (below threshold) and 1."""
    return (scored.groupBy(F.col(label).alias("actual"))
            .agg(F.count_if(F.col(score) < threshold).alias("predicted_0"),
                 F.count_if(F.col(score) >= threshold).alias("predicted_1"))
            .orderBy("actual"))


def decisions(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud",
              threshold: float = 0.30) -> DataFrame:
    """transaction_id, score, FRAUD/LEGIT decision, label and ok/ERRO."""
    d = decide(F.col(score), threshold)
    return scored.select("transaction_id", F.col(score).alias("fraud_score"), d.alias("decision"),
                         F.col(label).alias("is_fraud"), outcome(d, F.col(label)).alias("result"))


def top_risk(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud",
             k: int = 20, threshold: float = 0.30) -> DataFrame:
    """The ``k`` highest unrounded scores (ties by id) with time, category,
    amount, score, decision, label and hit or miss; a map-side top-k."""
    d = decide(F.col(score), threshold)
    top = scored.orderBy(F.col(score).desc(), F.col("transaction_id").asc()).limit(k)
    return top.select(
        "transaction_id",
        F.date_format("transaction_ts", "dd/MM HH:mm").alias("shown_at"),
        "category", F.round("amount", 2).alias("amount"),
        F.round(F.col(score), 4).alias("score"),
        d.alias("decision"), F.col(label).alias("is_fraud"),
        outcome(d, F.col(label)).alias("result"))


def golden_sample(sample: DataFrame, features_df: DataFrame, score: DataFrame) -> DataFrame:
    """Sample rows with a reference score and their nine features as ``f_*``.

    ``features_df`` and ``score`` are keyed by transaction_id; left joins on
    the id keep every sample row exactly once.
    """
    feats = features_df.select("transaction_id", *[F.col(f).alias(f"f_{f}") for f in schemas.FEATURE_COLUMNS])
    return (sample.select("transaction_id", "is_fraud")
            .join(score.select("transaction_id", "score"), "transaction_id", "left")
            .join(feats, "transaction_id", "left")
            .select("transaction_id", "is_fraud", "score", *[f"f_{f}" for f in schemas.FEATURE_COLUMNS]))


CATEGORICAL_FEATURES = ("category", "is_night")


def feature_parity(a: DataFrame, b: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Per feature: largest gap (numeric), rows that differ, ids on one side
    only, and whether the feature passed. Rows are matched on the id
    (NULL-safe)."""
    fa = a.select(F.col("transaction_id").alias("_id_a"), *[F.col(f).alias(f"a_{f}") for f in schemas.FEATURE_COLUMNS])
    fb = b.select(F.col("transaction_id").alias("_id_b"), *[F.col(f).alias(f"b_{f}") for f in schemas.FEATURE_COLUMNS])
    # Full outer join on the id, NULL-safe; a side marker tells which rows matched.
    j = (fa.withColumn("_in_a", F.lit(True))
         .join(fb.withColumn("_in_b", F.lit(True)), F.col("_id_a").eqNullSafe(F.col("_id_b")), "full_outer"))
    matched = F.coalesce(F.col("_in_a"), F.lit(False)) & F.coalesce(F.col("_in_b"), F.lit(False))
    aggs = [F.count_if(~matched).alias("missing")]
    for f in schemas.FEATURE_COLUMNS:
        x, y = F.col(f"a_{f}"), F.col(f"b_{f}")
        if f in CATEGORICAL_FEATURES:
            aggs += [F.lit(None).cast("double").alias(f"gap_{f}"),
                     F.count_if(matched & ~x.eqNullSafe(y)).alias(f"mis_{f}")]
        else:
            gap = F.when(x.cast("double") == y.cast("double"), F.lit(0.0)) \
                   .otherwise(F.abs(x.cast("double") - y.cast("double")))
            differs = (gap > tol) | (x.isNull() != y.isNull())
            aggs += [F.max(F.when(matched, gap)).alias(f"gap_{f}"),
                     F.count_if(matched & differs).alias(f"mis_{f}")]
    wide = j.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"gap_{f}").alias("max_abs_gap"),
                 F.col(f"mis_{f}").alias("mismatches"), F.col("missing").alias("missing"),
                 F.lit(i).alias("_pos"))
        for i, f in enumerate(schemas.FEATURE_COLUMNS)])))
    return (long.withColumn("passed", (F.col("mismatches") == 0) & (F.col("missing") == 0))
            .orderBy("_pos").drop("_pos"))


def score_parity(a: DataFrame, b: DataFrame, tol: float = 1e-4, label: str = "is_fraud",
                 worst: int = 5) -> DataFrame:
    """Largest gap, rows over tolerance and the ``worst`` rows, plus sanity:
    ids distinct, both classes present, scores finite and within [0, 1].

    ``a`` holds transaction_id, the label and ``score``; ``b`` holds
    transaction_id and ``score``. A NULL id matches a NULL id. A row without a
    partner, or without a score on one side, has no gap, counts as over tolerance
    and makes the scores invalid.
    """
    j = (a.select("transaction_id", label, F.col("score").alias("sa")).alias("a")
         .join(b.select("transaction_id", F.col("score").alias("sb")).alias("b"), F.expr("a.transaction_id <=> b.transaction_id"), "full")
         .select(F.coalesce("a.transaction_id", "b.transaction_id").alias("transaction_id"), label, "sa", "sb",
                 F.abs(F.col("sa") - F.col("sb")).alias("gap")))

    def valid(c):
        return F.coalesce(~F.isnan(c) & c.between(0.0, 1.0), F.lit(False))
    summary = j.agg(
        F.max("gap").alias("max_gap"),
        F.count_if(F.coalesce(F.col("gap") > tol, F.lit(True))).alias("over_tolerance"),
        (F.count_distinct(F.struct("transaction_id")) == F.count(F.lit(1))).alias("ids_distinct"),
        ((F.count_if(F.col(label) == 0) > 0) & (F.count_if(F.col(label) == 1) > 0)).alias("both_classes"),
        F.coalesce(F.bool_and(valid(F.col("sa")) & valid(F.col("sb"))), F.lit(True)).alias("scores_valid"))
    head = summary.select(F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("transaction_id"),
                          F.lit(None).cast("double").alias("gap"), "max_gap", "over_tolerance",
                          "ids_distinct", "both_classes", "scores_valid", F.lit(0).alias("_pos"))
    tail = (j.orderBy(F.col("gap").desc(), F.col("transaction_id").asc()).limit(worst)
            .select(F.lit("worst").alias("kind"), "transaction_id", "gap",
                    F.lit(None).cast("double").alias("max_gap"), F.lit(None).cast("bigint").alias("over_tolerance"),
                    F.lit(None).cast("boolean").alias("ids_distinct"), F.lit(None).cast("boolean").alias("both_classes"),
                    F.lit(None).cast("boolean").alias("scores_valid"), F.lit(1).alias("_pos")))
    return head.unionByName(tail).orderBy("_pos", F.col("gap").desc(), "transaction_id").drop("_pos")
