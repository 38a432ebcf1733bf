"""Table layouts of the travel-expense feed: Raw (text only) and Silver (typed).

Raw columns are listed in export order because CSV fields bind to them by
position.  Each Raw column carries its declared maximum width in characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw layer: (column, maximum width in characters), in export order.
RAW_COLUMNS: dict[str, list[tuple[str, int]]] = {
    "raw_viagem": [
        ("id_viagem", 20), ("num_proposta", 20), ("situacao", 50), ("viagem_urgente", 5),
        ("justificativa", 4000), ("cod_orgao_superior", 20), ("nome_orgao_superior", 255),
        ("cod_orgao_sol", 20), ("nome_orgao_sol", 255), ("cpf_viajante", 30),
        ("nome_viajante", 255), ("cargo", 255), ("funcao", 255), ("descricao_funcao", 255),
        ("data_inicio", 10), ("data_fim", 10), ("destinos", 4000), ("motivo", 4000),
        ("valor_diarias", 30), ("valor_passagens", 30), ("valor_devolucao", 30),
        ("valor_outros_gastos", 30),
    ],
    "raw_pagamento": [
        ("id_viagem", 20), ("num_proposta", 20), ("cod_orgao_superior", 20),
        ("nome_orgao_superior", 255), ("cod_orgao_pagador", 20), ("nome_orgao_pagador", 255),
        ("cod_ug_pagadora", 20), ("nome_ug_pagadora", 255), ("tipo_pagamento", 50),
        ("valor", 30),
    ],
    "raw_passagem": [
        ("id_viagem", 20), ("num_proposta", 20), ("meio_transporte", 50),
        ("pais_origem_ida", 60), ("uf_origem_ida", 40), ("cidade_origem_ida", 80),
        ("pais_destino_ida", 60), ("uf_destino_ida", 40), ("cidade_destino_ida", 80),
        ("pais_origem_volta", 60), ("uf_origem_volta", 40), ("cidade_origem_volta", 80),
        ("pais_destino_volta", 60), ("uf_destino_volta", 40), ("cidade_destino_volta", 80),
        ("valor_passagem", 30), ("taxa_servico", 30), ("data_emissao", 10), ("hora_emissao", 10),
    ],
    "raw_trecho": [
        ("id_viagem", 20), ("num_proposta", 20), ("sequencia_trecho", 10),
        ("origem_data", 10), ("pais_origem", 60), ("origem_uf", 40), ("origem_cidade", 80),
        ("destino_data", 10), ("pais_destino", 60), ("destino_uf", 40), ("destino_cidade", 80),
        ("meio_transporte", 50), ("numero_diarias", 30), ("missao", 10),
    ],
}

RAW_TABLES = tuple(RAW_COLUMNS)

# Which ZIP member feeds which Raw table; members are named "{year}_{entity}.csv".
MEMBER_ENTITIES: dict[str, str] = {
    "raw_viagem": "Viagem",
    "raw_pagamento": "Pagamento",
    "raw_passagem": "Passagem",
    "raw_trecho": "Trecho",
}

# Silver table that each Raw table feeds.
SILVER_OF_RAW: dict[str, str] = {
    "raw_viagem": "silver_viagem",
    "raw_pagamento": "silver_pagamento",
    "raw_passagem": "silver_passagem",
    "raw_trecho": "silver_trecho",
}
SILVER_TABLES = tuple(SILVER_OF_RAW.values())


def member_name(table: str, year: int | str = 2025) -> str:
    return f"{year}_{MEMBER_ENTITIES[table]}.csv"


def raw_column_names(table: str) -> list[str]:
    return [c for c, _ in RAW_COLUMNS[table]]


def raw_widths(table: str) -> dict[str, int]:
    return dict(RAW_COLUMNS[table])


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in raw_column_names(table)])


MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(12, 2)

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "silver_viagem": T.StructType([
        T.StructField("id_viagem", T.StringType()),
        T.StructField("num_proposta", T.StringType()),
        T.StructField("situacao", T.StringType()),
        T.StructField("viagem_urgente", T.StringType()),
        T.StructField("cod_orgao_superior", T.StringType()),
        T.StructField("nome_orgao_superior", T.StringType()),
        T.StructField("nome_viajante", T.StringType()),
        T.StructField("cargo", T.StringType()),
        T.StructField("data_inicio", T.DateType()),
        T.StructField("data_fim", T.DateType()),
        T.StructField("destinos", T.StringType()),
        T.StructField("motivo", T.StringType()),
        T.StructField("valor_diarias", MONEY),
        T.StructField("valor_passagens", MONEY),
        T.StructField("valor_devolucao", MONEY),
        T.StructField("valor_outros_gastos", MONEY),
        T.StructField("valor_total", TOTAL),
        T.StructField("duracao_dias", T.IntegerType()),
    ]),
    "silver_pagamento": T.StructType([
        T.StructField("id_pagamento", T.LongType()),
        T.StructField("id_viagem", T.StringType()),
        T.StructField("num_proposta", T.StringType()),
        T.StructField("nome_orgao_pagador", T.StringType()),
        T.StructField("nome_ug_pagadora", T.StringType()),
        T.StructField("tipo_pagamento", T.StringType()),
        T.StructField("valor", MONEY),
    ]),
    "silver_passagem": T.StructType([
        T.StructField("id_passagem", T.LongType()),
        T.StructField("id_viagem", T.StringType()),
        T.StructField("meio_transporte", T.StringType()),
        T.StructField("pais_origem_ida", T.StringType()),
        T.StructField("uf_origem_ida", T.StringType()),
        T.StructField("cidade_origem_ida", T.StringType()),
        T.StructField("pais_destino_ida", T.StringType()),
        T.StructField("uf_destino_ida", T.StringType()),
        T.StructField("cidade_destino_ida", T.StringType()),
        T.StructField("valor_passagem", MONEY),
        T.StructField("taxa_servico", MONEY),
        T.StructField("data_emissao", T.DateType()),
    ]),
    "silver_trecho": T.StructType([
        T.StructField("id_trecho", T.LongType()),
        T.StructField("id_viagem", T.StringType()),
        T.StructField("sequencia_trecho", T.IntegerType()),
        T.StructField("origem_data", T.DateType()),
        T.StructField("origem_uf", T.StringType()),
        T.StructField("origem_cidade", T.StringType()),
        T.StructField("destino_data", T.DateType()),
        T.StructField("destino_uf", T.StringType()),
        T.StructField("destino_cidade", T.StringType()),
        T.StructField("meio_transporte", T.StringType()),
        T.StructField("numero_diarias", MONEY),
    ]),
}

# Typed Raw columns of each table, by kind; everything else is text.
AMOUNT_COLUMNS: dict[str, list[str]] = {
    "raw_viagem": ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"],
    "raw_pagamento": ["valor"],
    "raw_passagem": ["valor_passagem", "taxa_servico"],
    "raw_trecho": ["numero_diarias"],
}
DATE_COLUMNS: dict[str, list[str]] = {
    "raw_viagem": ["data_inicio", "data_fim"],
    "raw_pagamento": [],
    "raw_passagem": ["data_emissao"],
    "raw_trecho": ["origem_data", "destino_data"],
}
UNSIGNED_COLUMNS: dict[str, list[str]] = {
    "raw_viagem": [],
    "raw_pagamento": [],
    "raw_passagem": [],
    "raw_trecho": ["sequencia_trecho"],
}
# Amounts that a CHECK (x >= 0) guards; the other trip amounts may be negative.
NON_NEGATIVE_COLUMNS: dict[str, list[str]] = {
    "raw_viagem": ["valor_diarias"],
    "raw_pagamento": ["valor"],
    "raw_passagem": ["valor_passagem", "taxa_servico"],
    "raw_trecho": ["numero_diarias"],
}
