"""DuckDB reference SQL for the staging and cleaning queries."""

from vendaval.queries.shared_sql import (
    EMAIL_PATTERN,
    SALE_KEY,
    TYPED_FEED,
    normalize_text,
    map_status,
    strip,
    title_case,
)


def _build_new_sales_cte(customers_table: str) -> str:
    return f"""
    new_sales AS (
        SELECT
            (SELECT coalesce(max(id_venda_raw), 0) FROM vendas_raw) + row_number() OVER (ORDER BY seq) AS id_venda_raw,
            id_cliente_raw, data_venda, valor_venda, status_pedido, id_cliente_raw IS NOT NULL AS flag_valid,
            id_venda::VARCHAR AS sale_key
        FROM feed LEFT JOIN (
            SELECT email, min(id_cliente_raw) AS id_cliente_raw FROM {customers_table}
            WHERE {strip("email")} <> '' GROUP BY email) USING (email))"""


_CUSTOMER_UPSERT_CTES = f"""
    feed AS (SELECT *, row_number() OVER (ORDER BY seq) AS line_no FROM ({TYPED_FEED})),
    incoming AS (
        SELECT nome, email, cidade, left({strip("estado")}, 2) AS state, min(seq) AS first_seq,
            min(line_no) AS first_line, coalesce({normalize_text("email")} NOT IN ('', 'nan'), false) AS flag_valid
        FROM feed GROUP BY nome, email, cidade, estado
        QUALIFY email IS NULL OR first_seq = max(first_seq) OVER (PARTITION BY email)),
    upserted AS (
        SELECT 'untouched' AS outcome, id_cliente_raw AS origin_id, * FROM clientes_raw ANTI JOIN incoming USING (email)
        UNION ALL
        SELECT 'updated', id_cliente_raw, id_cliente_raw, i.nome, email, i.cidade, state, i.flag_valid
        FROM clientes_raw JOIN incoming i USING (email)
        UNION ALL
        SELECT 'inserted', first_seq, first_line + (
                SELECT coalesce(max(id_cliente_raw), 0) FROM (FROM clientes_raw UNION ALL BY NAME FROM vendas_raw)),
            nome, email, cidade, state, flag_valid
        FROM incoming ANTI JOIN clientes_raw USING (email))"""

_EXTRACT_COLUMNS = """id_venda_raw, id_cliente_raw, nome, email, cidade, estado,
    data_venda, valor_venda, status_pedido, sale_key"""


def build_staged_extract_ctes(sales_query: str) -> str:
    """Build the CTEs that stage the feed and expose the last 30 days of ``sales_query`` as ``extracted``."""
    return f"""{_CUSTOMER_UPSERT_CTES}, {_build_new_sales_cte("upserted")},
    extracted AS (
        SELECT {_EXTRACT_COLUMNS} FROM ({sales_query}) LEFT JOIN upserted USING (id_cliente_raw)
        WHERE data_venda >= TIMESTAMP '2025-10-26 12:00:00' - INTERVAL 30 DAY)"""


WEEKLY_EXTRACT_CTES = build_staged_extract_ctes(
    "FROM vendas_raw UNION ALL FROM new_sales"
)
FULL_EXTRACT_CTE = f"""
    extracted AS (SELECT {_EXTRACT_COLUMNS} FROM vendas_raw LEFT JOIN clientes_raw USING (id_cliente_raw))"""

LENIENT_CLEANING_CTES = f"""
    cleaned_customers AS (
        SELECT id_cliente_raw, {title_case("coalesce(any_value(nome), 'Nome Desconhecido')")} AS nome,
            coalesce(any_value(email), 'sem_email@dominio.com') AS email, any_value(cidade) AS cidade,
            coalesce(any_value(estado), 'desconhecido') AS estado, min(id_venda_raw) AS first_sale
        FROM extracted GROUP BY id_cliente_raw),
    cleaned_sales AS (
        SELECT id_venda_raw, id_cliente_raw, data_venda, valor_venda,
            coalesce({map_status("status_pedido")}, 'desconhecido') AS status_pedido,
            valor_venda IS NULL AS venda_incompleta, data_venda IS NULL AS data_venda_invalida
        FROM extracted WHERE id_cliente_raw IS NOT NULL)"""

STRICT_CLEANING_CTES = f"""
    cleaned_customers AS (
        FROM (
            SELECT id_cliente_raw, {title_case("nome")} AS nome, {normalize_text("email")} AS email,
                coalesce({strip("cidade")}, 'Desconhecido') AS cidade, left({strip("estado")}, 2) AS estado, first_sale
            FROM (
                SELECT id_cliente_raw, nome, email, cidade, estado, min(id_venda_raw) AS first_sale
                FROM extracted GROUP BY ALL))
        WHERE contains(email, '@') AND nome <> ''),
    cleaned_sales AS (
        SELECT id_venda_raw, id_cliente_raw, c.email, data_venda, valor_venda,
            {map_status("e.status_pedido")} AS status_pedido, {SALE_KEY} AS sale_key
        FROM extracted e JOIN cleaned_customers c USING (id_cliente_raw)
        WHERE {map_status("e.status_pedido")} IS NOT NULL AND data_venda IS NOT NULL AND valor_venda >= 0)"""

_SELECT_CLEANED_ENTITIES = """
SELECT 'cliente' AS entity, id_cliente_raw AS id, * EXCLUDE (first_sale) FROM cleaned_customers
UNION ALL BY NAME SELECT 'venda' AS entity, id_venda_raw AS id, * EXCLUDE (id_venda_raw) FROM cleaned_sales"""

UPSERT_RAW_CUSTOMERS = f"WITH {_CUSTOMER_UPSERT_CTES} SELECT * FROM upserted"
APPEND_RAW_SALES = f"""
WITH feed AS ({TYPED_FEED}), {_build_new_sales_cte("clientes_raw")}
SELECT * FROM vendas_raw UNION ALL SELECT * FROM new_sales"""
STAGE_RAW = f"WITH {WEEKLY_EXTRACT_CTES} SELECT * FROM extracted"
CLEAN_LENIENT = (
    f"WITH {FULL_EXTRACT_CTE}, {LENIENT_CLEANING_CTES} {_SELECT_CLEANED_ENTITIES}"
)
CLEAN_STRICT = (
    f"WITH {FULL_EXTRACT_CTE}, {STRICT_CLEANING_CTES} {_SELECT_CLEANED_ENTITIES}"
)

QUARANTINE_REJECTS = f"""
WITH {FULL_EXTRACT_CTE}, {STRICT_CLEANING_CTES}
SELECT 'cliente' AS entity, id_cliente_raw AS id, concat_ws(',',
    CASE WHEN email IS NULL OR NOT contains(email, '@') THEN 'bad_email' END,
    CASE WHEN nome IS NULL OR {strip("nome")} = '' THEN 'bad_name' END) AS reasons
FROM clientes_raw SEMI JOIN vendas_raw USING (id_cliente_raw) ANTI JOIN cleaned_customers USING (id_cliente_raw)
UNION ALL
SELECT 'venda', id_venda_raw, concat_ws(',',
    CASE WHEN {map_status("status_pedido")} IS NULL THEN 'bad_status' END,
    CASE WHEN data_venda IS NULL THEN 'bad_date' END,
    CASE WHEN valor_venda IS NULL OR valor_venda < 0 THEN 'bad_amount' END,
    CASE WHEN first_sale IS NULL THEN 'bad_customer' END)
FROM vendas_raw LEFT JOIN cleaned_customers USING (id_cliente_raw) ANTI JOIN cleaned_sales USING (id_venda_raw)"""

REJECT_REASON_SUMMARY = f"""
WITH rejected AS ({QUARANTINE_REJECTS}),
sales AS (FROM rejected JOIN vendas_raw ON id = id_venda_raw WHERE entity = 'venda'),
kept_out AS (
    SELECT entity, id, valor_venda, true AS otherwise_valid FROM sales
    UNION ALL SELECT 'cliente', id_cliente_raw, valor_venda, reasons = 'bad_customer' FROM sales)
SELECT entity, reason, count(DISTINCT id) AS row_count, count(*) AS sale_count,
    sum(valor_venda)::DECIMAL(28, 2) AS total_amount, count(DISTINCT id) FILTER (reason = reasons) AS only_reason_rows,
    (sum(valor_venda) FILTER (reason = reasons AND otherwise_valid))::DECIMAL(28, 2) AS only_reason_amount
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM rejected) JOIN kept_out USING (entity, id)
GROUP BY entity, reason"""

EXPECTATION_SUITE = f"""
WITH {FULL_EXTRACT_CTE}, {LENIENT_CLEANING_CTES},
results (suite, rule_name, column_name, total_rows, unexpected_rows) AS (
    SELECT 'clientes_suite', 'not_null', 'nome', count(*), count(*) FILTER (nome IS NULL) FROM cleaned_customers
    UNION ALL SELECT 'clientes_suite', 'match_regex', 'email', count(*),
        count(*) FILTER (NOT regexp_matches(email, {EMAIL_PATTERN})) FROM cleaned_customers
    UNION ALL SELECT 'vendas_suite', 'not_null', 'id_cliente_raw', count(*),
        count(*) FILTER (id_cliente_raw IS NULL) FROM cleaned_sales
    UNION ALL SELECT 'vendas_suite', 'between', 'valor_venda', count(*),
        count(*) FILTER (valor_venda NOT BETWEEN 0 AND 100000) FROM cleaned_sales
    UNION ALL SELECT 'vendas_suite', 'of_type', 'data_venda', count(*),
        count(*) FILTER (typeof(data_venda) <> 'DATE') FROM cleaned_sales)
SELECT *, unexpected_rows = 0 AS success, max(unexpected_rows) OVER () = 0 AS all_success FROM results"""
