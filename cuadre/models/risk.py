"""Predict which recent sales will be cancelled, returned or disputed, in order to provision for future refunds.

The risk of a sale is the overall rate times one factor each for advertising, store and product. This is
actuarial credibility weighting: a factor is a group's ratio of observed to expected events, shrunk
towards 1 more strongly the noisier the estimate. The model is stored as a table, so it scales to any
number of products, and scoring takes only a few joins.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from cuadre.functions.sql import exprs, literal, aliased_columns
from cuadre.keys import ROW_KEY
from cuadre.operators.sales import is_abnormal
from cuadre.operators.skew import Keys, join_null_safe, force_shuffle_join
from cuadre.scratch import materialize
from cuadre.sources.datasets import Dataset

DEFAULT_CUTOFF = date(2025, 12, 1)

# Each level is fitted to the residual of the previous levels. All features are known at the time of sale.
LEVELS = {"advertising": ("ad_sale",), "store": ("store",), "product": ("store", "sku")}
OVERALL = "overall"

# Prior for the overall rate, weighted as a single observation.
PRIOR_RATE = 0.1

_FEATURES = sorted({column for columns in LEVELS.values() for column in columns})


def label_sales(sales: DataFrame) -> DataFrame:
    """Select and label the single-product sales used for training and scoring."""
    eligible = sales.filter(
        "row_role = 'standalone' AND sku IS NOT NULL AND sold_at IS NOT NULL"
    )
    return eligible.select(
        *ROW_KEY,
        "order_id",
        "sold_at",
        *_FEATURES,
        *aliased_columns(abnormal=is_abnormal()),
    )


def _with_factor(df: DataFrame, factors: DataFrame, keys: Keys) -> DataFrame:
    """Add each row's ``factor``. Store and product factor tables are unbounded, so they are never broadcast."""
    return join_null_safe(
        df, force_shuffle_join(factors) if "store" in keys else factors, keys
    )


def fit(training: DataFrame) -> DataFrame:
    """Fit the model, returning one ``factor`` per ``level`` and group."""
    segments = materialize(
        training.groupBy(*_FEATURES).agg(
            *aliased_columns(sales="count(*)", events="double(count_if(abnormal))")
        )
    )
    rate = f"(coalesce(sum(events), 0) + {PRIOR_RATE}) / (coalesce(sum(sales), 0) + 1)"
    overall = segments.select(*aliased_columns(level=literal(OVERALL), factor=rate))
    segments = segments.withColumns(
        exprs(expected=f"sales * {overall.first().factor}D")
    )
    factor_tables = [overall]
    for level, keys in LEVELS.items():
        groups = materialize(
            segments.groupBy(*keys).agg(
                *aliased_columns(events="sum(events)", expected="sum(expected)")
            )
        )
        # Estimate the variance of the true factors as the observed variance minus the sampling variance.
        excess_variance = (
            "sum(pow(events - expected, 2) - expected) / sum(pow(expected, 2))"
        )
        variance = groups.selectExpr(f"greatest({excess_variance}, 0D)").first()[0]
        factors = groups.select(
            *keys,
            *aliased_columns(
                factor=f"(1 + {variance}D * events) / (1 + {variance}D * expected)"
            ),
        )
        segments = (
            _with_factor(segments, factors, keys)
            .withColumns(exprs(expected="expected * factor"))
            .drop("factor")
        )
        factor_tables.append(factors.withColumns(exprs(level=literal(level))))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        factor_tables,
    )


def score(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add each sale's ``risk``. Stores and products not seen in training default to a factor of 1."""
    overall_rate = model.filter(f"level = '{OVERALL}'").first().factor
    scored = sales.withColumns(exprs(risk=f"{overall_rate}D"))
    for level, keys in LEVELS.items():
        factors = materialize(
            model.filter(f"level = '{level}'").select(*keys, "factor")
        )
        joined = _with_factor(scored, factors, keys)
        scored = joined.withColumns(exprs(risk="risk * coalesce(factor, 1)")).drop(
            "factor"
        )
    return scored.withColumns(exprs(risk="least(risk, 1D)"))


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the number of scored sales, the predicted and observed rates, and the ROC AUC."""
    predictions = scored.selectExpr("risk", "double(abnormal) AS label")
    auc = None
    if predictions.selectExpr("min(label) < max(label)").first()[0]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            predictions
        )
    return predictions.select(
        *aliased_columns(
            sales="count(*)",
            mean_risk="avg(risk)",
            abnormal_share="avg(label)",
            auc=f"double({literal(auc)})",
        )
    )


def predict_after_sales(
    sales: DataFrame, output: str, cutoff: date = DEFAULT_CUTOFF
) -> Dataset:
    """Train on sales before the cutoff, save the model, score later sales with the saved model, and evaluate it."""
    spark = sales.sparkSession
    labelled = materialize(label_sales(sales))
    is_before_cutoff = f"sold_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    model = Dataset(spark, output, "risk_model")
    scores = Dataset(spark, output, "risk_scores")
    model.write(fit(labelled.filter(is_before_cutoff)))
    scores.write(score(labelled.filter(f"NOT {is_before_cutoff}"), model.read()))
    Dataset(spark, output, "risk_quality").write(evaluate_predictions(scores.read()))
    return scores
