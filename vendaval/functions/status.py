"""Standard order statuses and their mapping from source values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.text import fold

DELIVERED = "entregue"
IN_TRANSIT = "em transporte"
LATE = "atrasado"
UNKNOWN = "desconhecido"

# Maps source values to standard statuses. "entregue" and "em transporte" are not source values,
# so the mapping is not idempotent and must be applied only once.
STATUS_SYNONYMS = {
    "concluído": DELIVERED,
    "finalizado": DELIVERED,
    "pendente": IN_TRANSIT,
    "em trânsito": IN_TRANSIT,
    "encaminhado": IN_TRANSIT,
    "atrasado": LATE,
}


def map_status(
    status: Column | str = "status_pedido",
    synonyms: Mapping[str, str] = STATUS_SYNONYMS,
) -> Column:
    """Map a source value to its standard status, returning null if it is unmapped.

    Matching ignores case and surrounding whitespace, but not accents. ``synonyms`` keys must be trimmed and lowercase.
    """
    status_map = F.create_map(
        *(F.lit(value) for pair in synonyms.items() for value in pair)
    )
    return F.coalesce(
        F.try_element_at(status_map, status), F.try_element_at(status_map, fold(status))
    )


def coalesce_unknown(value: Column | str) -> Column:
    """Replace a null status, state or city with `UNKNOWN`."""
    return F.coalesce(value, F.lit(UNKNOWN))
