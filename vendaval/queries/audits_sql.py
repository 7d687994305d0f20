"""DuckDB reference SQL for the audit queries."""

from vendaval.queries.shared_sql import (
    SALE_KEY,
    normalize_text,
    map_status,
    strip,
    select_latest_versions,
)

EXPECT_UNIQUE = f"""
SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'clientes_email' AS check_name, email AS key_value FROM clientes
    UNION ALL SELECT 'clientes_email_normalized', {normalize_text("email")} FROM clientes
    UNION ALL SELECT 'clientes_raw_email', email FROM clientes_raw
    UNION ALL SELECT 'current_version', sale_key FROM vendas_hist WHERE is_current)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

SCD2_INTEGRITY_AUDIT = """
WITH versions AS (
    SELECT *, lead(valid_from) OVER (sale ORDER BY valid_from, id_venda) AS next_from,
        bool_or(is_current) OVER sale AS has_current
    FROM vendas_hist WINDOW sale AS (PARTITION BY sale_key, CASE WHEN sale_key IS NULL THEN id_venda END))
SELECT id_venda, 'reversed' AS problem, sale_key FROM versions WHERE valid_to < valid_from
UNION ALL SELECT id_venda, 'flag_mismatch', sale_key FROM versions WHERE is_current <> (valid_to IS NULL)
UNION ALL SELECT id_venda, 'gap', sale_key FROM versions WHERE valid_to < next_from
UNION ALL SELECT id_venda, 'overlap', sale_key FROM versions WHERE coalesce(valid_to, DATE 'infinity') > next_from
UNION ALL SELECT id_venda, 'stale_current', sale_key FROM versions WHERE is_current AND next_from IS NOT NULL
UNION ALL SELECT id_venda, 'no_current', sale_key FROM versions WHERE next_from IS NULL AND NOT has_current"""

ORPHAN_REFERENCES = """
SELECT table_name, customer_id, count(*) AS row_count, sum(valor_venda)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT 'vendas_raw' AS table_name, id_cliente_raw AS customer_id, valor_venda
    FROM vendas_raw ANTI JOIN clientes_raw USING (id_cliente_raw)
    UNION ALL SELECT 'vendas', id_cliente, valor_venda FROM vendas ANTI JOIN clientes USING (id_cliente)
    UNION ALL SELECT 'vendas_hist', id_cliente, valor_venda FROM vendas_hist ANTI JOIN clientes USING (id_cliente))
GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
WITH staged AS (
    SELECT key AS sale_key, status AS staged_status
    FROM (SELECT id_venda_raw, {SALE_KEY} AS key, {map_status("status_pedido")} AS status FROM vendas_raw)
    WHERE status IS NOT NULL QUALIFY id_venda_raw = max(id_venda_raw) OVER (PARTITION BY key))
SELECT sale_key, staged_status, status_pedido AS history_status,
    CASE WHEN id_venda IS NULL THEN 'staged_only' WHEN staged_status IS NULL THEN 'history_only'
        WHEN staged_status = status_pedido THEN 'agree' ELSE 'differs' END AS outcome
FROM staged FULL JOIN ({select_latest_versions("FROM vendas_hist WHERE is_current AND sale_key IS NOT NULL")}) USING (sale_key)"""

REPORT_VERSION_DRIFT = """
SELECT id_cliente, count(*) FILTER (status_pedido = 'atrasado') AS late_all,
    count(*) FILTER (status_pedido = 'atrasado' AND is_current) AS late_current,
    coalesce(sum(valor_venda) FILTER (status_pedido = 'entregue'), 0)::DECIMAL(28, 2) AS revenue_all,
    coalesce(sum(valor_venda) FILTER (status_pedido = 'entregue' AND is_current), 0)::DECIMAL(28, 2) AS revenue_current
FROM vendas_hist SEMI JOIN clientes USING (id_cliente)
GROUP BY id_cliente HAVING late_all <> late_current OR revenue_all <> revenue_current"""

REMAP_CUSTOMER_IDS = f"""
WITH matches AS (
    SELECT id_cliente_raw, true AS has_email,
        (SELECT min(id_cliente) FROM clientes c WHERE c.email = r.email) AS exact_id,
        (SELECT min(id_cliente) FROM (SELECT *, {normalize_text("email")} AS folded FROM clientes) c WHERE c.folded = r.folded)
            AS normalized_id
    FROM (SELECT *, {normalize_text("email")} AS folded FROM clientes_raw) r WHERE {strip("email")} <> '')
SELECT id_venda_raw, id_cliente_raw, coalesce(exact_id, normalized_id) AS id_cliente,
    CASE WHEN has_email IS NULL THEN 'no_email' WHEN exact_id IS NOT NULL THEN 'exact'
        WHEN normalized_id IS NOT NULL THEN 'normalized' ELSE 'unmatched' END AS match_kind
FROM vendas_raw LEFT JOIN matches USING (id_cliente_raw)"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT id_cliente, CASE WHEN contains(email, '@') THEN {normalize_text("email")} END AS address
    FROM novas_vendas WHERE id_cliente IS NOT NULL),
reach (id_cliente, other) AS (
    SELECT id_cliente, id_cliente FROM uses
    UNION SELECT reach.id_cliente, b.id_cliente
    FROM reach JOIN uses a ON a.id_cliente = other JOIN uses b USING (address))
SELECT reach.id_cliente, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
    count(DISTINCT address) AS email_count
FROM reach JOIN uses ON uses.id_cliente = other GROUP BY reach.id_cliente"""
