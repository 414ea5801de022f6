"""Time-based holdout evaluation: train on earlier data and score the log's last week."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from shelfledger.functions.times import EPOCH, utc_date
from shelfledger.models.registry import save_model


def get_holdout_start(raw_events: DataFrame) -> date:
    """Return the start of the seven-day holdout period that ends on the log's latest UTC ingestion date."""
    (last_day,) = raw_events.selectExpr(utc_date("max(ingest_ts)")).first()
    return (last_day or EPOCH) - timedelta(days=6)


def score_risk(
    train_df: DataFrame,
    holdout_df: DataFrame,
    features: Mapping[str, str],
    label_col: str,
    model_path: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and return ``holdout_df`` with a ``risk`` column.

    ``risk`` is the probability that the boolean ``label_col`` is true. ``features`` maps names to SQL
    expressions, which are saved as part of the model. The report includes the ROC AUC on ``holdout_df``.
    """
    spark = train_df.sparkSession
    feature_sql = ", ".join(
        f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in features.items()
    )
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, {feature_sql} FROM __THIS__"
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")

    # One all-zero example per class acts as a prior and keeps the fit defined when the log has no history.
    prior_examples = spark.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in features), "id AS label"
    )
    examples = (
        feature_transformer.transform(train_df)
        .selectExpr(*features, f"CAST({label_col} AS BIGINT) AS label")
        .unionByName(prior_examples)
    )
    # With so few features, iteratively reweighted least squares needs far fewer passes than gradient methods.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-4
    )

    model = PipelineModel(
        [feature_transformer, assembler, regression.fit(assembler.transform(examples))]
    )
    # Round off floating-point noise that depends on the order in which the tasks' partial sums are merged.
    scored_df = model.transform(holdout_df).selectExpr(
        *holdout_df.columns, "round(prediction, 6) AS risk"
    )
    save_model(
        spark, model_path, model.save, _compute_evaluation_metrics(scored_df, label_col)
    )
    return scored_df


def _compute_evaluation_metrics(
    scored_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    labelled_df = scored_df.selectExpr("risk", f"CAST({label_col} AS DOUBLE) AS label")
    row_count, observed_rate, predicted_rate = labelled_df.selectExpr(
        "count(*)", "avg(label)", "avg(risk)"
    ).first()
    has_both_classes = row_count > 0 and 0 < observed_rate < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return {
        "held_out_rows": row_count,
        "observed_rate": observed_rate,
        "predicted_rate": predicted_rate,
        "area_under_roc": auc,
    }
