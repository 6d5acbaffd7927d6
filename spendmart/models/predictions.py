"""Models that predict a commitment's expense element, cancellation risk and payment delay.

Each model is fitted on the fiscal years up to ``last_training_year`` and saved at ``location`` (by
default in the shared checkpoint directory). The saved model then scores the later years, whose labels
are returned for evaluation but not used for prediction. Commitments are deduplicated by id.

Inputs are hashed into a fixed number of features, so no vocabulary is collected, the model's size
doesn't grow with the data, and null or unseen values need no special handling.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    exists,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    month,
    split,
    substring_index,
    transform,
    upper,
)

from spendmart.functions.columns import evaluate_once
from spendmart.functions.commitments import (
    CANCELLED,
    EXPENSE_NATURE,
    POSTED,
    PRODUCT_DESCRIPTION,
    PRODUCT_NAME,
    classifier_code,
    creditor_id,
    is_posted,
    issue_date,
    products,
)
from spendmart.functions.numbers import magnitude_bucket
from spendmart.functions.text import fold, person_kind
from spendmart.operators.joins import lookup_join
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.sources.scratch import materialize, scratch_location
from spendmart.sources.tables import Source, read_for_parsing
from spendmart.sources.views import DOCUMENT_KEY, read_payments

LAST_TRAINING_YEAR = 2023
NUM_WORD_FEATURES = 2**15
NUM_CATEGORICAL_FEATURES = 2**13

_SOLVER_PARAMS = {
    "weightCol": "count",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}


def nature_prediction(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict each commitment's expense element from its product names and descriptions, using naive Bayes."""
    commitments = read_for_parsing(spark, source)
    parsed = with_computed_columns(
        commitments, bought=products(commitments, PRODUCT_NAME, PRODUCT_DESCRIPTION)
    )
    names = col("bought")[PRODUCT_NAME]
    descriptions = col("bought")[PRODUCT_DESCRIPTION]

    def tokenize(texts: Column) -> Column:
        return array_distinct(split(fold(concat_ws(" ", texts)), " "))

    # Name tokens are more informative than description tokens, so uppercase them to make them separate features.
    examples = deduplicate_by_id(
        parsed.where(exists(names, isnotnull)),
        "ano",
        elemento_real=get(
            split(classifier_code(commitments, EXPENSE_NATURE), r"\."), 3
        ),
        words=concat(
            transform(tokenize(names), lambda token: upper(token)),
            tokenize(descriptions),
        ),
    )
    train_df, test_df = _split(
        materialize(examples.where(isnotnull("elemento_real")), "examples"),
        last_training_year,
    )
    if train_df.isEmpty():
        return test_df.select(
            "id", "elemento_real", lit(None).cast("string").alias("elemento_previsto")
        )

    label_indexer = StringIndexer(inputCol="elemento_real", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="elemento_previsto",
            labels=label_indexer.labels,
        ),
    ]
    model = _fit_and_save(stages, label_indexer.transform(train_df), location)
    return model.transform(test_df).select("id", "elemento_real", "elemento_previsto")


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict each commitment's cancellation probability, using logistic regression on features known at issue time."""
    labelled = read_for_parsing(spark, source).where(
        col("statusdocumento").isin(POSTED, CANCELLED)
    )
    is_cancelled = col("statusdocumento") == CANCELLED
    examples = deduplicate_by_id(
        labelled, "ano", cancelado=is_cancelled, traits=issue_time_features(labelled)
    )
    train_df, test_df = _split(materialize(examples, "examples"), last_training_year)
    train_df = train_df.withColumn("label", col("cancelado").cast("double"))
    cancellation_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if cancellation_rate in (0.0, 1.0):
        return test_df.select("id", "cancelado", lit(cancellation_rate).alias("risco"))

    # Collapse rows with the same features and label into one weighted row, so iteration cost doesn't grow with the table.
    weighted_examples = materialize(
        train_df.groupBy("traits", "label").count(), "profiles"
    )
    regression = LogisticRegression(regParam=5e-4, **_SOLVER_PARAMS)
    model = _fit_and_save(
        [_build_feature_hasher(), regression], weighted_examples, location
    )
    return model.transform(test_df).select(
        "id", "cancelado", vector_to_array(col("probability"))[1].alias("risco")
    )


def payment_delay_model(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the number of days from a posted commitment to its first posted payment.

    The target is log-transformed so that a few very long delays don't inflate typical predictions.
    """
    posted = read_for_parsing(spark, source).where(is_posted())
    commitments = deduplicate_by_id(
        posted,
        "ano",
        *DOCUMENT_KEY,
        issued=issue_date(),
        traits=issue_time_features(posted)
    )
    payments = read_payments(spark, source).where(is_posted())
    first_payments = payments.groupBy(DOCUMENT_KEY).agg(
        F.min(issue_date()).alias("paid")
    )
    examples = (
        lookup_join(
            materialize(commitments, "commitments"), first_payments, DOCUMENT_KEY
        )
        .select("id", "ano", "traits", datediff("paid", "issued").alias("dias_reais"))
        .where(col("dias_reais") >= 0)
    )
    train_df, test_df = _split(materialize(examples, "examples"), last_training_year)
    max_delay = train_df.agg(F.max("dias_reais")).first()[0]
    if not max_delay:
        return test_df.select("id", "dias_reais", lit(0.0).alias("dias_previstos"))

    # Least squares gives the same fit on the mean label of each feature combination, weighted by its row count.
    weighted_examples = train_df.groupBy("traits").agg(
        avg(log1p("dias_reais")).alias("label"), count("*").alias("count")
    )
    regression = LinearRegression(regParam=1e-3, solver="l-bfgs", **_SOLVER_PARAMS)
    model = _fit_and_save(
        [_build_feature_hasher(), regression],
        materialize(weighted_examples, "profiles"),
        location,
    )
    clipped_prediction = greatest(
        least("prediction", lit(math.log1p(max_delay))), lit(0.0)
    )
    return model.transform(test_df).select(
        "id", "dias_reais", expm1(clipped_prediction).alias("dias_previstos")
    )


def issue_time_features(commitments: DataFrame) -> Column:
    """Return the features known at issue time as an array of ``name=value`` strings, the saved models' input format."""

    def build_features(nature: Column) -> Column:
        values = {
            "modality": col("modalidade"),
            "unit": col("codigoug"),
            "creditor": person_kind(creditor_id()),
            "month": month(issue_date()),
            "size": magnitude_bucket("valor"),
            "group": substring_index(nature, ".", 2),
            "element": substring_index(nature, ".", -1),
        }
        return array(
            *[concat_ws("=", lit(name), value) for name, value in values.items()]
        )

    return evaluate_once(classifier_code(commitments, EXPENSE_NATURE), build_features)


def _build_feature_hasher() -> HashingTF:
    return HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_CATEGORICAL_FEATURES,
        binary=True,
    )


def _split(examples: DataFrame, last_training_year: int) -> tuple[DataFrame, DataFrame]:
    return examples.where(col("ano") <= last_training_year), examples.where(
        col("ano") > last_training_year
    )


def _fit_and_save(
    stages: list, train_df: DataFrame, location: str | None
) -> PipelineModel:
    location = location or scratch_location(train_df.sparkSession, "model")
    Pipeline(stages=stages).fit(train_df).save(location)
    return PipelineModel.load(location)
