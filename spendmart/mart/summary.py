"""The monthly summary of posted commitments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spendmart.functions.commitments import POSTED
from spendmart.functions.numbers import money_mean, money_sum
from spendmart.mart.fact import join_dimension_attributes
from spendmart.sources.store import Release

_GROUP_BY_ATTRIBUTES = {
    "sk_tempo_emissao": ["ano", "mes_num", "mes_nome", "trimestre"],
    "sk_ug": ["codigo_ug", "nome_ug"],
    "sk_natureza": ["codigo_natureza"],
}


def monthly_summary(release: Release) -> DataFrame:
    """Aggregate posted facts by issue month, unit and expense nature, excluding those with no issue date or nature."""
    return (
        join_dimension_attributes(release, _GROUP_BY_ATTRIBUTES)
        .where(col("status_documento") == POSTED)
        .dropna(subset=list(_GROUP_BY_ATTRIBUTES))
        .groupBy(
            *[column for columns in _GROUP_BY_ATTRIBUTES.values() for column in columns]
        )
        .agg(*amount_measures("valor_empenhado"))
    )


def amount_measures(amount_col: str) -> list[Column]:
    """Return the summary's aggregate expressions. The count includes commitments with a null amount."""
    return [
        count("*").alias("qtd_empenhos"),
        money_sum(amount_col).alias("total_empenhado"),
        money_mean(amount_col).alias("media_valor"),
        F.min(amount_col).alias("menor_valor"),
        F.max(amount_col).alias("maior_valor"),
    ]
