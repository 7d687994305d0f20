"""DuckDB reference SQL for the report queries."""

from vendaval.queries.shared_sql import is_valid_on, select_latest_versions

_DELIVERED_SALES = (
    "vendas JOIN clientes USING (id_cliente) WHERE status_pedido = 'entregue'"
)
_REVENUE_AGGREGATES = (
    "sum(valor_venda)::DECIMAL(28, 2) AS total_vendas, count(*) AS qtd_compras"
)
_ORDER_BY_REVENUE = "ORDER BY sum(valor_venda) DESC NULLS LAST, id_cliente"


def build_report_ctes(customers_table: str, sales_table: str, report_date: str) -> str:
    """Build the CTEs for the five weekly report datasets, without the leading ``WITH``."""
    return f"""
    ranking AS (
        SELECT id_cliente, nome, {_REVENUE_AGGREGATES}, row_number() OVER ({_ORDER_BY_REVENUE})::INT AS place
        FROM {sales_table} JOIN {customers_table} USING (id_cliente)
        WHERE status_pedido = 'entregue' AND data_venda >= DATE '{report_date}' - 7
        GROUP BY id_cliente, nome QUALIFY place <= 10),
    late AS (
        SELECT s.*, c.nome, c.email, c.estado FROM {sales_table} s JOIN {customers_table} c USING (id_cliente)
        WHERE status_pedido = 'atrasado' AND data_venda >= DATE '{report_date}' - 30),
    late_names AS (
        SELECT nome, count(*) AS qtd_atrasos, row_number() OVER (ORDER BY count(*) DESC, nome)::INT AS place
        FROM late WHERE nome IS NOT NULL GROUP BY nome QUALIFY place <= 10),
    late_states AS (
        SELECT estado, count(*) AS qtd_atrasos, row_number() OVER (ORDER BY count(*) DESC, estado)::INT AS place
        FROM late WHERE estado IS NOT NULL GROUP BY estado),
    late_days AS (SELECT data_venda, count(*) AS qtd_atrasos FROM late GROUP BY data_venda)"""


def union_report_datasets(
    customer_id_column: str = "id_cliente", order_id_column: str = "id_venda"
) -> str:
    """Build a query that unions the datasets defined by `build_report_ctes`."""
    return f"""
    SELECT 'top_customers' AS report, {customer_id_column}::VARCHAR AS item, nome, total_vendas, qtd_compras AS quantity
    FROM ranking
    UNION ALL SELECT 'late_orders', {order_id_column}::VARCHAR, nome, NULL, 1 FROM late
    UNION ALL SELECT 'top_late_customers', nome, nome, NULL, qtd_atrasos FROM late_names
    UNION ALL SELECT 'late_by_state', estado, NULL, NULL, qtd_atrasos FROM late_states
    UNION ALL SELECT 'late_by_day', data_venda::VARCHAR, NULL, NULL, qtd_atrasos FROM late_days"""


_REPORT_CTES = "WITH" + build_report_ctes("clientes", "vendas", "2025-08-31")

TOP_CUSTOMERS = f"{_REPORT_CTES} SELECT * FROM ranking"
LATE_ORDERS = f"""{_REPORT_CTES}
SELECT id_cliente, nome, id_venda, data_venda, email, estado, status_pedido FROM late
ORDER BY id_cliente, data_venda DESC, id_venda"""
TOP_LATE_CUSTOMERS = f"{_REPORT_CTES} SELECT * FROM late_names"
LATE_BY_STATE = f"{_REPORT_CTES} SELECT * FROM late_states"
LATE_BY_DAY = f"{_REPORT_CTES} SELECT * FROM late_days"
REPORT_BUNDLE = _REPORT_CTES + union_report_datasets()
REPORT_FROM_HISTORY = f"""
WITH current_versions AS ({select_latest_versions("FROM vendas_hist WHERE is_current")}),
{build_report_ctes("clientes", "current_versions", "2025-08-31")} {union_report_datasets()}"""

REVENUE_CHART_SERIES = f"""{_REPORT_CTES}
SELECT nome, sum(total_vendas)::DOUBLE / count(total_vendas) AS mean_total, count(*) AS customer_count,
    min(place) AS first_place
FROM ranking WHERE nome IS NOT NULL GROUP BY nome"""

REVENUE_BY_CUSTOMER = f"""
SELECT id_cliente, nome, {_REVENUE_AGGREGATES}, min(data_venda) AS first_sale, max(data_venda) AS last_sale
FROM {_DELIVERED_SALES} GROUP BY id_cliente, nome"""

TOP_CUSTOMERS_BY_STATE = f"""
SELECT estado, sale_month, row_number() OVER (PARTITION BY estado, sale_month {_ORDER_BY_REVENUE})::INT AS place,
    id_cliente, nome, {_REVENUE_AGGREGATES}
FROM (SELECT *, date_trunc('month', data_venda)::DATE AS sale_month FROM {_DELIVERED_SALES})
WHERE estado IS NOT NULL AND sale_month IS NOT NULL
GROUP BY estado, sale_month, id_cliente, nome QUALIFY place <= 10"""

WEEKLY_TOP_CUSTOMERS_AS_KNOWN = f"""
WITH sundays AS (SELECT DATE '2025-06-29' + 7 * range::INT AS report_date FROM range(10)),
known AS (
    SELECT * FROM sundays JOIN vendas_hist ON {is_valid_on("report_date")}
    QUALIFY sale_key IS NULL OR id_venda = max(id_venda) OVER (PARTITION BY report_date, sale_key))
SELECT report_date, row_number() OVER (PARTITION BY report_date {_ORDER_BY_REVENUE})::INT AS place,
    id_cliente, nome, {_REVENUE_AGGREGATES}
FROM known JOIN clientes USING (id_cliente)
WHERE status_pedido = 'entregue' AND data_venda >= report_date - 7
GROUP BY report_date, id_cliente, nome QUALIFY place <= 10"""

OPEN_ORDER_AGING = f"""
SELECT id_venda, sale_key, id_cliente, nome, email, status_pedido, valor_venda,
    (DATE '2025-08-31' - data_venda)::INT AS age_days, (DATE '2025-08-31' - valid_from)::INT AS days_in_status
FROM ({select_latest_versions("FROM vendas_hist WHERE is_current")}) LEFT JOIN clientes USING (id_cliente)
WHERE status_pedido IN ('em transporte', 'atrasado') AND data_venda < DATE '2025-08-01'"""

_LATE_RATE_AGGREGATES = """count(*) AS order_count, count(*) FILTER (late) AS late_count,
    count(DISTINCT id_cliente) FILTER (late) AS late_customers, count(*) FILTER (late) / count(*) AS late_rate"""
LATE_RATE_ROLLUP = f"""
WITH placed AS (
    SELECT id_cliente, coalesce(estado, 'desconhecido') AS estado, coalesce(cidade, 'desconhecido') AS cidade,
        status_pedido = 'atrasado' AS late
    FROM vendas JOIN clientes USING (id_cliente))
SELECT 'city' AS grain, estado, cidade, {_LATE_RATE_AGGREGATES} FROM placed GROUP BY estado, cidade
UNION ALL SELECT 'state', estado, '*', {_LATE_RATE_AGGREGATES} FROM placed GROUP BY estado
UNION ALL SELECT 'all', '*', '*', {_LATE_RATE_AGGREGATES} FROM placed HAVING count(*) > 0"""

ROLLING_LATE_ORDERS = """
WITH late AS (FROM vendas JOIN clientes USING (id_cliente) WHERE status_pedido = 'atrasado'),
calendar AS (
    SELECT unnest(generate_series(min(data_venda), max(data_venda), INTERVAL 1 DAY))::DATE AS sale_date FROM late)
SELECT sale_date, count(*) FILTER (data_venda = sale_date) AS late_count,
    count(*) FILTER (data_venda >= sale_date - 7) AS late_7d, count(data_venda) AS late_30d,
    count(DISTINCT id_cliente) AS customers_30d
FROM calendar LEFT JOIN late ON data_venda BETWEEN sale_date - 30 AND sale_date
GROUP BY sale_date"""

REPURCHASE_AFTER_LATE = """
SELECT date_trunc('month', data_venda)::DATE AS sale_month, status_pedido, count(*) AS order_count,
    count(*) FILTER (followed) AS followed_count, count(*) FILTER (followed) / count(*) AS followed_rate
FROM (
    SELECT *, EXISTS (
        FROM vendas later
        WHERE later.id_cliente = sale.id_cliente AND later.data_venda - sale.data_venda BETWEEN 1 AND 30) AS followed
    FROM vendas sale
    WHERE id_cliente IS NOT NULL AND status_pedido IN ('atrasado', 'entregue') AND data_venda <= DATE '2025-08-01')
GROUP BY ALL"""

EXPORT_SALES_CSV = """
SELECT id_venda, id_cliente, nullif(nome, '') AS nome, nullif(email, '') AS email, nullif(cidade, '') AS cidade,
    nullif(estado, '') AS estado, data_venda, valor_venda, nullif(status_pedido, '') AS status_pedido
FROM vendas JOIN clientes USING (id_cliente)"""

DATABASE_ROUND_TRIP = """
SELECT id_venda, id_cliente, nome, email, estado, data_venda, valor_venda, status_pedido
FROM vendas LEFT JOIN clientes USING (id_cliente)"""
