"""The feed queries in DuckDB SQL."""

from vendaval.queries.shared_sql import (
    EMAIL_PATTERN,
    MISSING_TOKENS,
    TYPED_FEED,
    day,
    map_status,
    null_if_missing,
    strip,
)

PARSE_FEED = TYPED_FEED

_DAY_FIRST_DATE = day("data_venda", r"\d\d/\d\d/\d{4}", "%d/%m/%Y")
_ISO_DATE_WITH_TIME = day(
    "data_venda",
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "%Y-%m-%d %H:%M:%S",
)
PARSE_DATES_LISTED_FORMATS = f"""
SELECT seq, coalesce(iso, day_first, iso_time) AS data_venda,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN iso_time IS NOT NULL THEN 'iso_time' END AS date_format
FROM (SELECT seq, {day("data_venda")} AS iso, {_DAY_FIRST_DATE} AS day_first, {_ISO_DATE_WITH_TIME} AS iso_time FROM novas_vendas)"""

NORMALIZE_STATUS = f"""
SELECT status_raw, coalesce(standard, 'desconhecido') AS status_pedido, standard IS NOT NULL AS is_mapped,
    count(*) AS row_count
FROM (SELECT status_pedido AS status_raw, {map_status("status_pedido")} AS standard FROM novas_vendas)
GROUP BY status_raw, standard"""

SCAN_OPTIONAL_DELIVERIES = """
WITH schedule AS (SELECT DATE '2025-09-14' + 7 * range::INT AS run_date, true AS listed FROM range(7))
SELECT run_date, listed IS NOT NULL AS expected, count(seq) > 0 AS delivered, count(seq) AS row_count,
    count(DISTINCT id_venda) AS sale_count
FROM schedule FULL JOIN novas_vendas USING (run_date) GROUP BY run_date, listed"""

STRICT_DATE_GATE = f"""
SELECT run_date, count(*) AS row_count, count(*) FILTER (missing) AS missing_dates, count(*) FILTER (bad) AS bad_dates,
    NOT bool_or(bad) AS accepted, min(seq) FILTER (bad) AS first_bad_seq,
    arg_min(data_venda, seq) FILTER (bad) AS first_bad_value
FROM (
    SELECT *, {null_if_missing("data_venda")} IS NULL AS missing, NOT missing AND {day("data_venda")} IS NULL AS bad
    FROM novas_vendas)
GROUP BY run_date"""

FEED_EXPECTATIONS = f"""
WITH feed AS ({TYPED_FEED}),
judged AS (
    SELECT run_date, 'nome_not_null' AS rule_name, nome IS NOT NULL AS holds FROM feed
    UNION ALL SELECT run_date, 'id_cliente_not_null', id_cliente IS NOT NULL FROM feed
    UNION ALL SELECT run_date, 'email_regex', regexp_matches(email, {EMAIL_PATTERN}) FROM feed
    UNION ALL SELECT run_date, 'valor_between', valor_venda BETWEEN 0 AND 100000 FROM feed
    UNION ALL SELECT run_date, 'data_is_date', data_venda IS NOT NULL FROM feed)
SELECT run_date, rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS unexpected_rows,
    unexpected_rows / nullif(checked_rows, 0) AS unexpected_share, unexpected_rows = 0 AS success
FROM judged GROUP BY run_date, rule_name"""

FEED_COLUMN_PROFILE = f"""
SELECT run_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell IN {MISSING_TOKENS}) AS token_count,
    count(*) FILTER (cell <> {strip("cell")}) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM novas_vendas UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (nome, email, cidade, estado, data_venda, valor_venda, status_pedido))
GROUP BY run_date, column_name"""

LATE_ARRIVING_SALES = f"""
WITH feed AS (SELECT *, (run_date - data_venda)::INT AS age_days FROM ({TYPED_FEED}))
SELECT seq, id_venda, run_date, data_venda, valor_venda, age_days,
    EXISTS (FROM feed other WHERE other.id_venda = line.id_venda AND other.age_days < 30) AS seen_in_time
FROM feed line WHERE age_days >= 30"""

CONFLICTING_RESENDS = f"""
SELECT id_venda, count(*) AS row_count, count(DISTINCT id_cliente) AS customer_count,
    count(DISTINCT data_venda) AS date_count, count(DISTINCT valor_venda) AS amount_count,
    arg_min(valor_venda, seq) AS first_amount, arg_max(valor_venda, seq) AS last_amount
FROM ({TYPED_FEED}) WHERE id_venda IS NOT NULL
GROUP BY id_venda HAVING greatest(customer_count, date_count, amount_count) > 1"""
