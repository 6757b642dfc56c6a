"""Schemas of the raw layer, the trusted layer and the other input tables.

Stored data keeps the Portuguese column names of the public extracts; see docs/data_dictionary.md.
"""

# Columns of an extract, in order. All are strings.
RAW_COLUMNS = tuple("""
    id pesid data_inversa horario uf br km causa_acidente tipo_acidente classificacao_acidente fase_dia
    condicao_metereologica tipo_pista tracado_via id_veiculo tipo_envolvido estado_fisico idade sexo
    ilesos feridos_leves feridos_graves mortos ignorados feridos pessoas latitude longitude
    """.split())

# Fallback header names, used when an extract lacks the raw column.
RAW_ALIASES = {
    "condicao_metereologica": "condicao_meteorologica",
    "pesid": "id_envolvido",
}

# The accident, vehicle and person identifiers.
KEY_COLUMNS = ("id", "id_veiculo", "pesid")

# Categorical columns of the trusted layer.
CATEGORIES = (
    "causa_acidente",
    "classificacao_acidente",
    "condicao_meteorologica",
    "fase_dia",
    "sexo",
    "estado_fisico",
    "tipo_envolvido",
)

# A person's outcome as five 0/1 counters: dead, slightly injured, seriously injured, uninjured, unknown.
COUNTERS = ("mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados")

# Accident-level totals of people injured and people involved, repeated on each of the accident's raw rows.
TOTALS = ("feridos", "pessoas")

TRUSTED_TYPES = {
    "id": "bigint",
    "id_veiculo": "string",
    "pesid": "string",
    "data_inversa": "date",
    "uf": "string",
    "br": "string",
    "latitude": "double",
    "longitude": "double",
    **dict.fromkeys(CATEGORIES, "string"),
    "idade": "bigint",
    **dict.fromkeys(COUNTERS, "bigint"),
}
TRUSTED_COLUMNS = tuple(TRUSTED_TYPES)
TRUSTED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRUSTED_TYPES.items()
)

FEED_SCHEMA = (
    "record_id bigint, batch_id bigint, sent_at timestamp_ntz, id bigint, "
    + ", ".join(
        f"{name} string" for name in TRUSTED_COLUMNS if name not in ("id", "ignorados")
    )
)
ARCHIVE_SCHEMA = (
    "archive_id bigint, extract_year int, fetched_at timestamp_ntz, content binary"
)
SNAPSHOT_FILE_SCHEMA = (
    "file_id bigint, folder string, modified_at timestamp_ntz, content binary"
)
REGION_SCHEMA = "uf string, regiao string"
HOLIDAY_SCHEMA = (
    "holiday_id bigint, holiday_name string, first_date date, last_date date"
)
SELECTION_SCHEMA = (
    "selection_id bigint, anos array<int>, regioes array<string>, ufs array<string>"
)
