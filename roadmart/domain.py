"""Domain constants for Brazilian federal-highway accident records."""

from datetime import date
from typing import NamedTuple

# Codes of the 26 states and the Federal District.
STATE_CODES = tuple(
    "ac al am ap ba ce df es go ma mg ms mt pa pb pe pi pr rj rn ro rr rs sc se sp to".split()
)

# The five official regions and their states.
REGIONS = {
    "Centro-Oeste": ("df", "go", "ms", "mt"),
    "Nordeste": ("al", "ba", "ce", "ma", "pb", "pe", "pi", "rn", "se"),
    "Norte": ("ac", "am", "ap", "pa", "ro", "rr", "to"),
    "Sudeste": ("es", "mg", "rj", "sp"),
    "Sul": ("pr", "rs", "sc"),
}

# Strings that represent a missing value in the extracts, in addition to null.
MISSING_TOKENS = ("", "NA")

# Placeholders that cleaning fills in for a missing category and for a missing person, vehicle or highway id.
UNKNOWN_CATEGORY = "nao_informado"
UNKNOWN_ID = "0"

# Lower-case outcomes (estado_fisico) that mean the person died.
FATAL_OUTCOMES = ("morto", "óbito", "obito")

# Roles (tipo_envolvido) that some analyses treat separately.
PEDESTRIAN = "pedestre"
WITNESS = "testemunha"

# Patterns matching the lower-case accident classifications for "with deaths" and "no victims".
DEATHS_LABEL = "morta"
NO_VICTIMS_LABEL = "sem v[íi]t"

# Quarantine reason for rows whose accident id or date cannot be parsed.
QUARANTINE_REASON = "Falha critica de parsing: ID ou Data ausentes/corrompidos"

# Display names: weekdays from Sunday, months from January, and the two severities.
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
FATAL_SEVERITY = "Fatal (Óbito)"
NON_FATAL_SEVERITY = "Não Fatal (Ferido/Ileso)"

# Defaults for the analysis period, the audit date and the date of a new snapshot.
FIRST_YEAR = 2021
LAST_YEAR = 2025
AUDIT_DAY = date(2026, 1, 1)
SNAPSHOT_DAY = date(2026, 1, 2)


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


BRAZIL_BBOX = BoundingBox(south=-34, north=6, west=-74, east=-34)
