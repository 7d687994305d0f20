"""DuckDB SQL fragments shared by the reference queries.

The queries implement each rule as simply as possible and share no code with Spark, so they verify it independently.
"""

MISSING_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
EMAIL_PATTERN = r"'[^@]+@[^@]+\.[^@]+'"

_WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\pZ]"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({strip(expr)})"


def title_case(expr: str) -> str:
    """Return SQL that trims a string and capitalizes each sequence of letters."""
    tokens = rf"regexp_extract_all({strip(expr)}, '\pL+|\PL+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def map_status(status: str) -> str:
    """Return SQL that maps a status to its canonical value, or null if it is unrecognized."""
    return f"""CASE {normalize_text(status)}
        WHEN 'concluído' THEN 'entregue' WHEN 'finalizado' THEN 'entregue'
        WHEN 'pendente' THEN 'em transporte' WHEN 'em trânsito' THEN 'em transporte'
        WHEN 'encaminhado' THEN 'em transporte' WHEN 'atrasado' THEN 'atrasado' END"""


def day(
    expr: str, pattern: str = r"\d{4}-\d\d-\d\d", date_format: str = "%Y-%m-%d"
) -> str:
    """Return SQL that parses a trimmed string as a date.

    The result is null unless the string fully matches ``pattern`` and is a valid date in year 1 or later.
    """
    parsed = f"try_strptime({strip(expr)}, '{date_format}')"
    return f"CASE WHEN regexp_full_match({strip(expr)}, '{pattern}') AND year({parsed}) >= 1 THEN {parsed}::DATE END"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN {MISSING_TOKENS} THEN {expr} END"


def select_latest_versions(versions_query: str) -> str:
    """Return SQL that selects the latest version per sale key, keeping all versions with a null key."""
    return f"""SELECT * FROM ({versions_query})
        QUALIFY sale_key IS NULL OR id_venda = max(id_venda) OVER (PARTITION BY sale_key)"""


def is_valid_on(as_of_date: str) -> str:
    """Return a SQL predicate that checks whether a version is valid on ``as_of_date``."""
    return f"(valid_from <= {as_of_date} AND (valid_to IS NULL OR valid_to > {as_of_date}))"


SALE_KEY = f"coalesce(nullif({strip('sale_key')}, ''), 'raw-' || id_venda_raw)"

TYPED_FEED = rf"""
SELECT *, data_venda IS NULL AS date_invalid, valor_venda IS NULL AS amount_missing
FROM (
    SELECT seq, run_date, id_cliente,
        {null_if_missing("nome")} AS nome, {null_if_missing("email")} AS email,
        {null_if_missing("cidade")} AS cidade, {null_if_missing("estado")} AS estado,
        id_venda, {day("data_venda")} AS data_venda,
        CASE WHEN regexp_full_match({strip("valor_venda")}, '-?\d{{1,16}}(\.\d\d?)?')
            THEN try_cast({strip("valor_venda")} AS DECIMAL(18, 2)) END AS valor_venda,
        {null_if_missing("status_pedido")} AS status_pedido
    FROM novas_vendas
)"""

STATUS_UPDATES = f"""
SELECT * FROM (SELECT * REPLACE ({map_status("status_pedido")} AS status_pedido) FROM ({TYPED_FEED}))
WHERE id_venda IS NOT NULL AND status_pedido IS NOT NULL"""
