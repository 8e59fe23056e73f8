"""Linear models of revenue and profitability.

List columns are hashed into a fixed number of features, so model size does not grow with the catalogue. Scores are
rounded to six decimals so that results do not depend on floating-point summation order during training.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.functions.lists import item_set
from reelbook.functions.sql import named_columns
from reelbook.operators.staging import materialize

# Ridge penalty as a row count: the effect of a genre or company with about this many movies is shrunk by half.
PRIOR_ROWS = 20

# Training normally converges in about five iterations. Reaching this limit raises an error.
MAX_ITERATIONS = 100

# Very small budgets were mostly entered in thousands or millions, so budgets below 100,000 get a separate slope.
_BUDGET_FEATURES = ("ln(budget / 1e7)", "least(ln(budget / 1e5), 0)")
_RUNTIME_FEATURES = (
    "IF(runtime > 0, (least(runtime, 240) - 100) / 30, 0)",
    "IF(runtime > 0, 0, 1)",
)
_RECEPTION_FEATURES = (
    "IF(vote_average > 0, least(vote_average, 10) - 6, 0)",
    "IF(vote_average > 0, 0, 1)",
    "log1p(greatest(vote_count, 0))",
    "isnull(vote_count)",
    "log1p(greatest(popularity, 0))",
    "isnull(popularity)",
)


def revenue_forecast(movies: DataFrame, *, first_scored_year: int = 2020) -> DataFrame:
    """Predict log revenue for recent movies with a budget, using budget, runtime, genres and companies.

    Without training data, the predicted revenue equals the budget.
    """
    examples = _build_examples(
        movies,
        "ln(revenue)",
        [*_BUDGET_FEATURES, *_RUNTIME_FEATURES],
        {"genres": 128, "production_companies": 256},
    )
    return _fit_and_predict(
        examples, first_scored_year, "gaussian", untrained="ln(budget)"
    ).selectExpr(
        "id",
        "budget",
        "label AS actual_log_revenue",
        "round(prediction, 6) AS predicted_log_revenue",
    )


def profitability_classifier(
    movies: DataFrame, *, first_scored_year: int = 2020
) -> DataFrame:
    """Predict the probability that revenue exceeds budget for recent movies with a budget.

    Uses budget, reception, runtime and genres as features. Without training data, the probability is 0.5.
    """
    examples = _build_examples(
        movies,
        "double(revenue > budget)",
        [*_BUDGET_FEATURES, *_RUNTIME_FEATURES, *_RECEPTION_FEATURES],
        {"genres": 128},
    )
    return _fit_and_predict(
        examples, first_scored_year, "binomial", untrained="0.5D"
    ).selectExpr("id", "label = 1 AS profitable", "round(prediction, 6) AS probability")


def _build_examples(
    movies: DataFrame, label: str, figures: Sequence[str], hash_sizes: Mapping[str, int]
) -> DataFrame:
    """Build ``features`` for movies with a budget, and a ``label`` for those whose revenue is known.

    ``figures`` holds the SQL expressions for the numeric features. ``hash_sizes`` maps each list column to the number
    of features it is hashed into.
    """
    numeric_features = {
        f"figure_{index}": f"double({expression})"
        for index, expression in enumerate(figures)
    }
    item_sets = {f"{column}_items": item_set(column) for column in hash_sizes}
    input_columns = named_columns(
        label=f"IF(revenue > 0, {label}, NULL)", **numeric_features, **item_sets
    )
    examples = movies.filter("budget > 0").select(
        "id", "budget", "release_year", *input_columns
    )
    for column, num_features in hash_sizes.items():
        hasher = HashingTF(
            inputCol=f"{column}_items",
            outputCol=column,
            numFeatures=num_features,
            binary=True,
        )
        examples = hasher.transform(examples)
    return VectorAssembler(
        inputCols=[*numeric_features, *hash_sizes], outputCol="features"
    ).transform(examples)


def _fit_and_predict(
    examples: DataFrame, first_scored_year: int, family: str, untrained: str
) -> DataFrame:
    """Fit a ridge model on movies before ``first_scored_year`` and add a ``prediction`` to those from that year on.

    The solver uses least squares, iteratively reweighted if needed, as gradient descent would take dozens of passes.
    """
    labelled = examples.filter(
        f"label IS NOT NULL AND release_year < {first_scored_year:d}"
    )
    training = materialize(labelled.select("features", "label"))
    to_score = examples.filter(f"release_year >= {first_scored_year:d}")
    if training.isEmpty():
        return to_score.withColumn("prediction", F.expr(untrained))

    # Drop constant features: they would make the equations singular, and Spark would fall back to an inexact solver.
    summary = training.agg(
        F.count("label"),
        F.avg("label"),
        F.var_pop("label"),
        Summarizer.variance(training.features),
    )
    num_rows, label_mean, label_variance, feature_variances = summary.first()
    nonconstant_indices = feature_variances.toArray().nonzero()[0].tolist()
    if not nonconstant_indices or not label_variance:
        return to_score.withColumn("prediction", F.lit(label_mean))
    slicer = VectorSlicer(
        inputCol="features", outputCol="varying", indices=nonconstant_indices
    )
    estimator = GeneralizedLinearRegression(
        family=family,
        featuresCol="varying",
        regParam=PRIOR_ROWS / num_rows,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    )
    model = estimator.fit(slicer.transform(training))
    if model.summary.numIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model has not converged in {MAX_ITERATIONS} iterations"
        )
    return model.transform(slicer.transform(to_score))
