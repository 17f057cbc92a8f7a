"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from caregrid.sources.scratch import store_with_metric


def fit_logistic(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> Column:
    """Fit a logistic regression on the boolean ``label_col`` and return the predicted probability column.

    Features must be non-null numeric or boolean columns. A single pass aggregates the input into weighted
    distinct feature combinations, so the optimiser never iterates over the full dataset. The model is
    returned as a SQL expression over the feature columns. If only one class is present, training is skipped
    and every row gets the observed positive rate, or 0.5 if there are no labelled rows.
    """
    weighted_df, positive_rate = store_with_metric(
        df.filter(f"{label_col} IS NOT NULL").groupBy(*feature_cols, label_col).count(),
        f"sum(if({label_col}, count, 0)) / sum(count)",
    )
    if positive_rate in (None, 0.0, 1.0):
        return lit(0.5 if positive_rate is None else positive_rate)
    feature_exprs = [f"double({name})" for name in feature_cols]
    train_df = weighted_df.select(
        array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        F.expr(f"double({label_col}) AS label"),
        "count",
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-3
    ).fit(train_df)
    terms = [
        f"{float(coef)}D * {expr}"
        for coef, expr in zip(model.coefficients, feature_exprs, strict=True)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
