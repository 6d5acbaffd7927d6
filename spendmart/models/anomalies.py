"""Explainable anomaly scores that show an auditor what is unusual about a commitment.

Each feature (the ``aspect`` column) compares one attribute of a commitment with its peer group: its amount within
the same expense nature, its creditor within the same unit, and so on. A feature's surprisal, in bits, measures:

* for a categorical attribute, how much rarer the value is than a typical peer's, so it is 0 if all are equally rare;
* for a numeric attribute, the log-scale distance from the peer median, relative to the interquartile range (IQR).

Small peer groups are smoothed towards the global baseline. The anomaly score is the sum over all features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    log2,
    percentile,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spendmart.functions.commitments import (
    EXPENSE_NATURE,
    FUNDING_SOURCE,
    CLASSIFIER_NAME,
    classifier_code,
    classifiers,
    creditor_id,
    issue_date,
    posting_date,
)
from spendmart.functions.dates import is_weekend
from spendmart.operators.joins import lookup_join, apply_lookups
from spendmart.operators.rows import deduplicate_by_id, with_computed_columns
from spendmart.sources.scratch import materialize
from spendmart.sources.tables import Source, read_for_parsing

# Feature name -> (scored attribute, peer group attribute). On a tie, the feature listed first is reported.
ANOMALY_FEATURES = {
    "valor_na_natureza": ("size", "nature"),
    "valor_no_credor": ("size", "documento"),
    "credor_na_unidade": ("documento", "codigo_ug"),
    "natureza_no_credor": ("nature", "documento"),
    "natureza_na_unidade": ("nature", "codigo_ug"),
    "unidade_no_ano": ("codigo_ug", "ano"),
    "fonte_na_unidade": ("funding", "codigo_ug"),
    "modalidade_na_natureza": ("modalidade", "nature"),
    "dia_na_unidade": ("on_weekend", "codigo_ug"),
    "prazo_na_unidade": ("posting_lag", "codigo_ug"),
}
NUMERIC_ATTRIBUTES = ("size", "posting_lag")
# Number of other commitments in a peer group at which the peer and global baselines have equal weight.
SMOOTHING_PRIOR_COUNT = 5
# Numeric values are binned in 1% steps. There are only a few thousand bins, so exact quartiles need little memory.
BINS_PER_LOG_UNIT = 100
MIN_SPREAD_BINS = 25

_OBSERVATION_KEY = ["aspect", "peers", "value"]


def commitment_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each commitment's anomaly score, top contributing feature (null if none) and that feature's score."""

    def build_observation(feature_id: int, attribute: str, peer_key: str) -> Column:
        # Hash categorical values so that all features fit in one column and null is treated as its own category.
        value = (
            col(attribute) if attribute in NUMERIC_ATTRIBUTES else xxhash64(attribute)
        )
        return struct(
            lit(feature_id).alias("aspect"),
            xxhash64(peer_key).alias("peers"),
            value.alias("value"),
        )

    attributes = _extract_attributes(read_for_parsing(spark, source))
    feature_structs = [
        build_observation(feature_id, *feature)
        for feature_id, feature in enumerate(ANOMALY_FEATURES.values())
    ]
    observations = attributes.select("id", inline(array(*feature_structs))).where(
        isnotnull("value")
    )
    counts = materialize(observations.groupBy(_OBSERVATION_KEY).count(), "value-counts")

    baseline_lookups = [
        (
            materialize(
                counts.groupBy(group_cols).agg(_baseline_stats().alias(name)), "norms"
            ),
            group_cols,
            "inner",
        )
        for name, group_cols in {
            "of_peers": ["aspect", "peers"],
            "of_all": ["aspect"],
        }.items()
    ]
    peer_weight = (col("of_peers.rows") - 1) / (
        col("of_peers.rows") - 1 + SMOOTHING_PRIOR_COUNT
    )
    peer_surprisal = _surprisal(col("of_peers"), col("count"))
    global_surprisal = _surprisal(col("of_all"), col("overall"))
    # Cast to decimal so that the total score does not depend on summation order.
    surprisal = (
        (peer_weight * peer_surprisal + (1 - peer_weight) * global_surprisal)
        .cast("decimal(8,4)")
        .alias("surprise")
    )
    global_counts = counts.groupBy("aspect", "value").agg(
        F.sum("count").alias("overall")
    )
    enriched_counts = apply_lookups(
        counts, [*baseline_lookups, (global_counts, ["aspect", "value"], "inner")]
    )
    surprisals = enriched_counts.select(*_OBSERVATION_KEY, surprisal).where(
        col("surprise") > 0
    )

    feature_sort_key = struct(
        "surprise",
        -col("aspect"),
        lit(list(ANOMALY_FEATURES))[col("aspect")].alias("aspect"),
    )
    scores = (
        lookup_join(
            observations, materialize(surprisals, "surprises"), _OBSERVATION_KEY
        )
        .groupBy("id")
        .agg(F.sum("surprise").alias("score"), F.max(feature_sort_key).alias("most"))
    )
    return attributes.join(scores, "id", "left").select(
        "id",
        "codigo_ug",
        "documento",
        "valor",
        zeroifnull("score").cast("double").alias("pontuacao"),
        col("most.aspect").alias("motivo"),
        col("most.surprise").cast("double").alias("pontuacao_motivo"),
    )


def _baseline_stats() -> Column:
    """Aggregate value counts into a struct of row count, mean log frequency and quartiles."""
    row_count = F.sum("count")
    return struct(
        row_count.alias("rows"),
        (F.sum(col("count") * log2("count")) / row_count - log2(row_count)).alias(
            "typical_log_share"
        ),
        percentile(
            when(_is_numeric_feature(), col("value")), [0.25, 0.5, 0.75], col("count")
        ).alias("quartiles"),
    )


def _is_numeric_feature() -> Column:
    return col("aspect").isin(
        [
            feature_id
            for feature_id, (attribute, _) in enumerate(ANOMALY_FEATURES.values())
            if attribute in NUMERIC_ATTRIBUTES
        ]
    )


def _surprisal(baseline: Column, value_count: Column) -> Column:
    """Return the surprisal of a value that occurs in ``value_count`` of the baseline's rows.

    Numeric values within one IQR (at least ``MIN_SPREAD_BINS``) of the median score 0.
    """
    q1, median, q3 = (baseline.quartiles[index] for index in range(3))
    distance = (col("value") - median) / greatest(q3 - q1, lit(MIN_SPREAD_BINS))
    rarity = baseline.typical_log_share - log2(value_count / baseline.rows)
    return greatest(
        when(_is_numeric_feature(), log2((1 + distance**2) / 2)).otherwise(rarity),
        lit(0),
    )


def _log_bin(value: Column) -> Column:
    return F.round(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT).cast(
        "bigint"
    )


def _extract_attributes(commitments: DataFrame) -> DataFrame:
    parsed_classifiers = classifiers(
        commitments, CLASSIFIER_NAME, types=[EXPENSE_NATURE, FUNDING_SOURCE]
    )
    parsed = with_computed_columns(commitments, classificadores=parsed_classifiers)
    attributes = deduplicate_by_id(
        parsed,
        "ano",
        "valor",
        "modalidade",
        codigo_ug=col("codigoug"),
        documento=creditor_id(),
        size=_log_bin(col("valor")),
        nature=classifier_code(parsed, EXPENSE_NATURE),
        funding=classifier_code(parsed, FUNDING_SOURCE),
        on_weekend=is_weekend(issue_date()),
        posting_lag=_log_bin(datediff(posting_date(), issue_date())),
    )
    return materialize(attributes, "traits")
