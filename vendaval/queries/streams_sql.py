"""DuckDB reference SQL that computes the expected streaming outputs as batch queries."""

from vendaval.queries.shared_sql import STATUS_UPDATES, TYPED_FEED, map_status, strip

STREAM_FIRST_SEEN_SALES = f"""
SELECT id_venda, seq, run_date, id_cliente, data_venda, valor_venda, status_pedido
FROM ({TYPED_FEED}) ANTI JOIN vendas USING (id_venda)
WHERE id_venda IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY run_date, seq) = 1"""

STREAM_STATUS_CHANGES = f"""
SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY run_date, seq)::INT AS change_no
FROM (
    SELECT seq, id_venda, run_date,
        lag(status_pedido) OVER (PARTITION BY id_venda ORDER BY run_date, seq) AS old_status,
        status_pedido AS new_status
    FROM ({STATUS_UPDATES}))
WHERE old_status IS DISTINCT FROM new_status"""

STREAM_LATE_BY_DAY = f"""
SELECT data_venda, count(*) AS sale_count, count(*) FILTER (status_pedido = 'atrasado') AS qtd_atrasos
FROM (FROM ({STATUS_UPDATES}) WHERE data_venda > run_date - 30 QUALIFY seq = max(seq) OVER (PARTITION BY id_venda))
GROUP BY data_venda"""

STREAM_WEEKLY_REVENUE = f"""
WITH counted AS (
    SELECT id_cliente, data_venda - dayofweek(data_venda)::INT AS week_start, valor_venda FROM ({STATUS_UPDATES})
    WHERE status_pedido = 'entregue' AND id_cliente IS NOT NULL AND valor_venda >= 0 AND data_venda > run_date - 30
    QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY run_date, seq) = 1)
SELECT week_start, id_cliente, nome, sum(valor_venda)::DECIMAL(28, 2) AS total_vendas, count(*) AS qtd_compras
FROM counted LEFT JOIN clientes USING (id_cliente) GROUP BY ALL"""

STREAM_SETTLED_DAYS = f"""
WITH lasting AS (
    FROM ({STATUS_UPDATES}) WHERE data_venda > run_date - 30
    QUALIFY coalesce(lead(run_date) OVER (PARTITION BY id_venda ORDER BY run_date, seq) >= data_venda + 30, true))
SELECT data_venda, status_pedido, count(*) AS sale_count, sum(valor_venda)::DECIMAL(28, 2) AS total_vendas
FROM (FROM lasting QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY run_date, seq) = 1)
WHERE data_venda <= (SELECT max(run_date) - 30 FROM novas_vendas) GROUP BY ALL"""

STREAM_QUARANTINE = f"""
SELECT seq, run_date, id_venda, CASE WHEN faults = '' THEN 'accepted' ELSE 'quarantine' END AS route,
    nullif(faults, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN email IS NULL OR NOT contains(email, '@') THEN 'bad_email' END,
        CASE WHEN nome IS NULL OR {strip("nome")} = '' THEN 'bad_name' END,
        CASE WHEN {map_status("status_pedido")} IS NULL THEN 'bad_status' END,
        CASE WHEN data_venda IS NULL THEN 'bad_date' END,
        CASE WHEN valor_venda IS NULL OR valor_venda < 0 THEN 'bad_amount' END) AS faults
    FROM ({TYPED_FEED}))"""
