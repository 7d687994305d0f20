"""The load queries in DuckDB SQL. Jobs with one run per delivery have no SQL version; tests replay them row by row."""

from vendaval.queries.history_sql import CLASSIFIED_SALES_CTE, STORED_VERSIONS_CLOSED
from vendaval.queries.reports_sql import union_report_datasets, build_report_ctes
from vendaval.queries.shared_sql import (
    STATUS_UPDATES,
    TYPED_FEED,
    select_latest_versions,
)
from vendaval.queries.staging_sql import (
    LENIENT_CLEANING_CTES,
    STRICT_CLEANING_CTES,
    WEEKLY_EXTRACT_CTES,
    FULL_EXTRACT_CTE,
    build_staged_extract_ctes,
)

_DIRECT_LOAD_CTES = f"""
    feed AS ({TYPED_FEED}),
    all_customers AS (
        SELECT *, false AS is_new FROM clientes
        UNION ALL SELECT id_cliente, nome, email, cidade, estado, true FROM feed ANTI JOIN clientes USING (id_cliente)
        WHERE id_cliente IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id_cliente)),
    all_sales AS (
        SELECT *, false AS is_new FROM vendas
        UNION ALL SELECT id_venda, id_cliente, data_venda, valor_venda, status_pedido, true
        FROM feed ANTI JOIN vendas USING (id_venda)
        WHERE id_venda IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id_venda))"""

_CUSTOMER_LOAD_CTES = """
    taken_ids AS (FROM clientes UNION ALL BY NAME FROM vendas UNION ALL BY NAME FROM vendas_hist),
    all_customers AS (
        SELECT 'stored' AS origin, id_cliente AS origin_id, * FROM clientes
        UNION ALL SELECT 'loaded', id_cliente_raw,
            (SELECT coalesce(max(id_cliente), 0) FROM taken_ids) + row_number() OVER (ORDER BY email),
            nome, email, cidade, estado
        FROM (FROM cleaned_customers QUALIFY first_sale = min(first_sale) OVER (PARTITION BY email))
        ANTI JOIN clientes USING (email)),
    id_by_email AS (SELECT email, min(id_cliente) AS id_cliente FROM all_customers GROUP BY email)"""


def _build_sale_id_expr(table: str) -> str:
    return f"""(SELECT coalesce(max(id_venda), 0) FROM {table})
        + id_venda_raw - (SELECT min(id_venda_raw) FROM cleaned_sales) + 1"""


_APPEND_SALES_QUERY_TAIL = f"""{LENIENT_CLEANING_CTES}, {_CUSTOMER_LOAD_CTES},
    all_sales AS (
        SELECT 'stored' AS origin, id_venda AS origin_id, * FROM vendas
        UNION ALL SELECT 'loaded', id_venda_raw, {_build_sale_id_expr("vendas")}, id_cliente, data_venda, valor_venda, status_pedido
        FROM cleaned_sales JOIN cleaned_customers USING (id_cliente_raw) JOIN id_by_email USING (email))
SELECT s.origin, s.origin_id, id_venda, id_cliente, nome, email, data_venda, valor_venda, status_pedido
FROM all_sales s LEFT JOIN all_customers USING (id_cliente)"""


def _build_history_load_ctes(run_date: str) -> str:
    return f"""{STRICT_CLEANING_CTES}, {_CUSTOMER_LOAD_CTES}, {CLASSIFIED_SALES_CTE},
    opened AS (
        SELECT 'loaded' AS origin, id_venda_raw AS origin_id, {_build_sale_id_expr("vendas_hist")} AS id_venda, id_cliente,
            data_venda, valor_venda, status_pedido, sale_key, DATE '{run_date}' AS valid_from,
            lead(DATE '{run_date}') OVER (PARTITION BY sale_key ORDER BY id_venda_raw) AS valid_to
        FROM classified JOIN id_by_email USING (email) WHERE outcome <> 'unchanged'),
    all_versions AS ({STORED_VERSIONS_CLOSED} UNION ALL SELECT *, valid_to IS NULL FROM opened)"""


_SELECT_ALL_VERSIONS = """
SELECT v.origin, v.origin_id, id_venda, id_cliente, nome, email, data_venda, valor_venda, status_pedido,
    sale_key, valid_from, valid_to, is_current
FROM all_versions v LEFT JOIN all_customers USING (id_cliente)"""

_WEEKLY_RUN_CTES = (
    f"WITH {WEEKLY_EXTRACT_CTES}, {_build_history_load_ctes('2025-10-26')}"
)

DIRECT_LOAD = f"""
WITH {_DIRECT_LOAD_CTES}
SELECT 'cliente' AS entity, id_cliente AS id, id_cliente, nome, email, cidade, estado,
    NULL::DATE AS data_venda, NULL::DECIMAL(18, 2) AS valor_venda, NULL::VARCHAR AS status_pedido, is_new
FROM all_customers
UNION ALL SELECT 'venda', id_venda, id_cliente, NULL, NULL, NULL, NULL, data_venda, valor_venda, status_pedido, is_new
FROM all_sales"""

DIRECT_LOAD_AND_REPORT = f"""
WITH {_DIRECT_LOAD_CTES}, {build_report_ctes("all_customers", "all_sales", "2025-10-26")} {union_report_datasets()}"""

DIRECT_LOAD_SUMMARY = """
WITH lines AS (
    SELECT *,
        run_date = min(run_date) OVER (PARTITION BY id_cliente)
            AND id_cliente NOT IN (SELECT id_cliente FROM clientes) AS new_customer,
        run_date = min(run_date) OVER (PARTITION BY id_venda)
            AND id_venda NOT IN (SELECT id_venda FROM vendas) AS new_sale
    FROM novas_vendas)
SELECT run_date, strftime(run_date, '%d-%m-%y') AS run_label, count(*) AS rows_read,
    count(DISTINCT id_cliente) FILTER (new_customer) AS customers_inserted,
    count(DISTINCT id_venda) FILTER (new_sale) AS sales_inserted,
    count(*) FILTER (id_venda IS NULL) AS rows_without_sale_id,
    rows_read - sales_inserted - rows_without_sale_id AS sales_ignored
FROM lines GROUP BY run_date"""

UPSERT_LATEST_SALES = f"""
WITH latest AS (FROM ({STATUS_UPDATES}) QUALIFY seq = max(seq) OVER (PARTITION BY id_venda))
SELECT *, 'untouched' AS outcome FROM vendas ANTI JOIN latest USING (id_venda)
UNION ALL SELECT id_venda, id_cliente, data_venda, valor_venda, status_pedido,
    CASE WHEN id_venda IN (SELECT id_venda FROM vendas) THEN 'updated' ELSE 'inserted' END
FROM latest"""

INSERT_NEW_BY_EMAIL = f"WITH {FULL_EXTRACT_CTE}, {STRICT_CLEANING_CTES}, {_CUSTOMER_LOAD_CTES} SELECT * FROM all_customers"
LOAD_APPEND = f"WITH {FULL_EXTRACT_CTE}, {_APPEND_SALES_QUERY_TAIL}"
LENIENT_RUN = (
    f"WITH {build_staged_extract_ctes('FROM new_sales')}, {_APPEND_SALES_QUERY_TAIL}"
)
LOAD_HISTORY = f"WITH {FULL_EXTRACT_CTE}, {_build_history_load_ctes('2025-09-07')} {_SELECT_ALL_VERSIONS}"
WEEKLY_RUN_RESTART = _WEEKLY_RUN_CTES + _SELECT_ALL_VERSIONS

WEEKLY_RUN = f"""{_WEEKLY_RUN_CTES},
current_versions AS ({select_latest_versions("FROM all_versions WHERE is_current")}),
{build_report_ctes("all_customers", "current_versions", "2025-10-26")}
{union_report_datasets("place", "coalesce('key:' || sale_key, 'id:' || id_venda)")}"""

RUN_METRICS = f"""{_WEEKLY_RUN_CTES}
SELECT 'feed_rows' AS metric, count(*) AS row_count FROM novas_vendas
UNION ALL SELECT 'raw_customers_inserted', count(*) FROM upserted WHERE outcome = 'inserted'
UNION ALL SELECT 'raw_customers_updated', count(*) FROM upserted WHERE outcome = 'updated'
UNION ALL SELECT 'sales_unlinked', count(*) FROM new_sales WHERE id_cliente_raw IS NULL
UNION ALL SELECT 'extract_rows', count(*) FROM extracted
UNION ALL SELECT 'customers_valid', count(*) FROM cleaned_customers
UNION ALL SELECT 'customers_rejected', count(*)
    FROM upserted SEMI JOIN extracted USING (id_cliente_raw) ANTI JOIN cleaned_customers USING (id_cliente_raw)
UNION ALL SELECT 'sales_valid', count(*) FROM cleaned_sales
UNION ALL SELECT 'sales_rejected', count(*) FROM extracted ANTI JOIN cleaned_sales USING (id_venda_raw)
UNION ALL SELECT 'customers_inserted', count(*) FROM all_customers WHERE origin = 'loaded'
UNION ALL SELECT 'versions_opened', count(*) FROM opened"""

PUBLISH_RUN_TO_DATABASE = f"""{_WEEKLY_RUN_CTES}
SELECT entity, origin, origin_id, id, id_cliente, nome, email, cidade, estado, flag_valid,
    data_venda, valor_venda, status_pedido, sale_key, valid_from, valid_to, is_current
FROM (
    SELECT 'versao' AS entity, id_venda AS id, * FROM ({_SELECT_ALL_VERSIONS})
    UNION ALL BY NAME
    SELECT 'cliente_raw' AS entity, if(outcome = 'inserted', 'loaded', 'stored') AS origin, id_cliente_raw AS id, *
    FROM upserted)"""

REMOVE_APPEND_DUPLICATES = """
SELECT min(id_venda) AS id_venda, id_cliente, data_venda, valor_venda, status_pedido, count(*) AS copies
FROM vendas GROUP BY ALL"""
