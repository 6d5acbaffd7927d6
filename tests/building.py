"""Test data builders for the source tables. All names, tax ids and malformed values are synthetic."""

import json
import random
import re
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.sizing import SMALL_INPUT_SETTING
from spendmart.sources.tables import SCHEMAS

# Simulate large tables by disabling auto-broadcast joins, partition coalescing and small-input repartitioning.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SMALL_INPUT_SETTING: "0",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(28,8)": pa.decimal128(28, 8),
}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Omitted columns are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in re.findall(r"(\w+) (\w+(?:\(.*?\))?)", schema)
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from dicts or tuples. ``schema`` is a DDL string or the name of a source table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_source(folder: Path, **tables: list) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def tag(type_code: object, name: str | None, segments: list | None = None) -> dict:
    """Build a classifier record. ``segments`` defaults to ``name`` split on dots."""
    return {
        "codigoTipoClassificador": type_code,
        "nomeTipoClassificador": f"Tipo {type_code}",
        "nomeClassificador": name,
        "valoresClassificador": (
            (name or "").split(".") if segments is None else segments
        ),
    }


def product(
    product_id: object,
    name: str | None = "CANETA",
    unit: str | None = "UN",
    **fields: object,
) -> dict:
    """Build a purchased product record."""
    return {
        "id": product_id,
        "nomeProdutoGenerico": name,
        "unidadeFornecimentoGenerico": unit,
        **fields,
    }


def make_commitment(commitment_id: int, **overrides: object) -> dict:
    """Build a posted commitment that is valid for the mart, then apply ``overrides``. Lists are serialized as JSON."""
    row = {
        "id": commitment_id,
        "codigo": f"NE{commitment_id}",
        "ano": 2024,
        "codigoug": "010",
        "nomeug": "Unidade Dez",
        "codigocredor": "00000000000100",
        "nomecredor": "Credor Um",
        "dataemissao": "2024-03-03",
        "datacontabilizacao": "2024-03-04",
        "modalidade": "ORDINARIO",
        "statusdocumento": "CONTABILIZADO",
        "tipoalteracao": "NENHUMA",
        "valor": 100,
        "classificadores": [
            tag(33, "3.3.90.30"),
            tag(28, "1.00"),
            tag(67, "01.2.3.04.122.500.1000"),
        ],
        "itens": [],
        "produto": [],
        **overrides,
    }
    return {
        name: json.dumps(value) if isinstance(value, list) else value
        for name, value in row.items()
    }


def make_payment(
    payment_id: int,
    commitment_code: str | None,
    issue_date: str | None,
    amount: object = 10,
    **overrides: object,
) -> dict:
    """Build a posted payment for unit 010, then apply ``overrides``."""
    row = {
        "id": payment_id,
        "codigone": commitment_code,
        "codigoug": "010",
        "dataemissao": issue_date,
        "valor": amount,
    }
    return {**row, "statusdocumento": "CONTABILIZADO", **overrides}


def make_edge_case_tables() -> dict[str, list]:
    """Generate low-cardinality source tables with key collisions, ties and combinations of data quality issues."""
    rng = random.Random(7)

    def pick(*values):
        return rng.choice(values)

    def maybe_corrupt(value, *edge_cases):
        return value if rng.random() < 0.85 else pick(None, *edge_cases)

    def random_list(factory, max_size):
        return [factory() for _ in range(rng.randint(0, max_size))]

    def random_date():
        return date(pick(2019, 2021, 2022, 2024), pick(1, 12), 20) + timedelta(
            rng.randint(0, 11)
        )

    def random_amount():
        return maybe_corrupt(pick(100, 100, 250, Decimal("0.05"), 48_000), 0, -40)

    def random_json_array(factory, max_size):
        return maybe_corrupt(
            random_list(factory, max_size),
            "",
            "NULL",
            "null",
            '{"id": 1}',
            '[{"id": 1',
            '[1, null, "x", {}]',
        )

    def random_classifier():
        return pick(
            tag(
                pick(33, "33"),
                maybe_corrupt(
                    pick("3.3.90.30", "4.4.90.52", "3.1"), "", "5..90.", "3.3.90.30.1"
                ),
            ),
            tag(33, "3.3.90.30", pick(["3", None, 90], [], ["3", "3", "91"])),
            tag(28, maybe_corrupt(pick("1.00", "4.10", "7"), "1.00000000000")),
            tag(
                67,
                maybe_corrupt(
                    pick("01.2.3.04.122.500.1000", "01.2.3.05", "01.2"),
                    "02.1.1.1.1.1.1.1",
                    ".",
                ),
            ),
            tag(maybe_corrupt(5, "33A"), pick("Ação", "acao")),
        )

    def random_item():
        item_classifiers = maybe_corrupt(
            random_list(lambda: tag(pick(141, "152", None), pick("30.01", None)), 3), {}
        )
        value = maybe_corrupt(pick(50, 25.5, "100.00"), "12,50")
        return {
            "valor": value,
            "classificadoresStr": "a\\b",
            "classificadores": item_classifiers,
        }

    def random_product():
        name = maybe_corrupt(pick("CANETA", "Caneta", "LÁPIS"))
        unit = maybe_corrupt("UN", "", " ", "CX")
        amounts = {
            "quantidade": maybe_corrupt(2, "1,5"),
            "precoUnitario": pick(1, 1, 1.25, "3.75", 50, 0),
            "precoTotal": 100,
        }
        return product(maybe_corrupt(pick(9, "10", 11), "S/N"), name, unit, **amounts)

    def random_unit_code():
        return maybe_corrupt(pick("010", "010", "10", "020"), "030", "")

    def random_status():
        return maybe_corrupt("CONTABILIZADO", "CANCELADO", "contabilizado")

    commitments = [
        make_commitment(
            commitment_id,
            codigo=maybe_corrupt(f"NE{rng.randint(1, 12)}", "NULL"),
            ano=maybe_corrupt(random_date().year, 23, 202300),
            codigoug=random_unit_code(),
            nomeug=maybe_corrupt(pick("Unidade", "unidade", "Ünidade")),
            codigocredor=maybe_corrupt(
                pick("000.000.001-00", "00000000100", "00000000000100", "00000000200"),
                "NULL",
                "",
                " 1 ",
            ),
            nomecredor=maybe_corrupt(
                pick("Credor Um Ltda", "Credor Un Ltda", "Credor Dois"),
                "NULL",
                "",
                "x" * 201,
            ),
            dataemissao=maybe_corrupt(
                str(random_date()), "NULL", "2023-02-30", "01/02/2021", "2021-1-2"
            ),
            datacontabilizacao=maybe_corrupt(
                f"{random_date()}{pick('', ' 10:00:00')}", "NULL", "2026-01-02", ""
            ),
            modalidade=maybe_corrupt(pick("ORDINARIO", "GLOBAL"), "Global "),
            statusdocumento=random_status(),
            tipoalteracao=maybe_corrupt("NENHUMA", "ANULACAO", "ANULACAO", "REFORCO"),
            codparcela=pick(None, "1", "NULL"),
            valor=random_amount(),
            classificadores=random_json_array(random_classifier, 6),
            itens=random_json_array(random_item, 3),
            produto=random_json_array(random_product, 3),
        )
        for commitment_id in range(1, 301)
    ]
    payments = [
        make_payment(
            n,
            maybe_corrupt(f"NE{rng.randint(1, 14)}"),
            maybe_corrupt(str(random_date()), "NULL"),
            random_amount(),
            codigoug=random_unit_code(),
            statusdocumento=random_status(),
        )
        for n in range(1, 121)
    ]

    def random_fk(max_id):
        return maybe_corrupt(rng.randint(1, max_id), 999)

    def random_name():
        return maybe_corrupt(pick("Ana", "ana", "Ána", "Bia"))

    return {
        "empenhos": commitments + rng.choices(commitments, k=40) + commitments[:1] * 50,
        "ordem_bancaria_orcamentaria": payments + rng.choices(payments, k=20),
        "unidade_gestora": [
            (
                pick("010", "020", "040", None),
                maybe_corrupt(random_date().year),
                *[random_name() for _ in range(5)],
            )
            for _ in range(24)
        ],
        "nota_fiscal": [
            (
                n,
                random_fk(60),
                maybe_corrupt(random_date()),
                random_fk(9),
                random_fk(4),
                random_fk(2),
                random_amount(),
            )
            for n in range(1, 81)
        ],
        "item_nota_fiscal": [
            (
                random_fk(70),
                random_fk(7),
                maybe_corrupt(2, 0, -1),
                random_amount(),
                random_amount(),
            )
            for _ in range(500)
        ],
        "produto": [
            (n, random_name(), random_fk(4), random_amount(), random_amount())
            for n in range(1, 10)
        ],
        "categoria": [(n, random_name()) for n in range(1, 5)],
        "pessoa_fisica": [(n, random_name()) for n in range(1, 91)],
        "endereco": [(random_fk(95), random_fk(8)) for _ in range(700)],
        "bairro": [(n, random_fk(4)) for n in range(1, 9)],
        "cidade": [(1, "Vale", 1), (2, "Vale", 1), (3, None, 2), (4, "Vale", 2)],
        "estado": [(1, "AA"), (2, None)],
    }
