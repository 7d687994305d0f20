"""The history queries in DuckDB SQL."""

from vendaval.queries.shared_sql import (
    STATUS_UPDATES,
    TYPED_FEED,
    strip,
    is_valid_on,
    select_latest_versions,
)
from vendaval.queries.staging_sql import STRICT_CLEANING_CTES, FULL_EXTRACT_CTE

_VERSION_COLUMNS = (
    "id_venda, id_cliente, data_venda, valor_venda, status_pedido, sale_key, valid_from"
)
_VERSION_WINDOW = "(PARTITION BY sale_key ORDER BY valid_from, id_venda)"
_CURRENT_VERSIONS = select_latest_versions("FROM vendas_hist WHERE is_current")


def _select_versions_as_of(as_of_date: str) -> str:
    return select_latest_versions(
        "FROM vendas_hist WHERE " + is_valid_on(f"DATE '{as_of_date}'")
    )


def _classify_changes(changes_sql: str, order_by: str) -> str:
    return f"""
        SELECT * EXCLUDE (is_first, is_stored), CASE WHEN is_first AND NOT is_stored THEN 'new'
            WHEN previous_status = status_pedido THEN 'unchanged' ELSE 'changed' END AS outcome
        FROM (
            SELECT c.*, row_number() OVER arrival = 1 AS is_first, head.id_venda IS NOT NULL AS is_stored,
                coalesce(lag(c.status_pedido) OVER arrival, head.status_pedido) AS previous_status
            FROM ({changes_sql}) c LEFT JOIN ({_CURRENT_VERSIONS}) head USING (sale_key)
            WINDOW arrival AS (PARTITION BY c.sale_key ORDER BY {order_by}))"""


_PENDING_SALES = """
    FROM cleaned_sales s
    WHERE NOT EXISTS (FROM vendas_hist h WHERE h.sale_key = s.sale_key AND h.raw_sale_id >= s.id_venda_raw)"""
CLASSIFIED_SALES_CTE = (
    f"classified AS ({_classify_changes(_PENDING_SALES, 'id_venda_raw')})"
)

STORED_VERSIONS_CLOSED = f"""
    SELECT 'stored' AS origin, id_venda AS origin_id, {_VERSION_COLUMNS},
        CASE WHEN h.is_current AND closed_on IS NOT NULL THEN closed_on ELSE valid_to END AS valid_to,
        h.is_current AND closed_on IS NULL AS is_current
    FROM vendas_hist h
    LEFT JOIN (SELECT sale_key, min(valid_from) AS closed_on FROM opened GROUP BY sale_key) USING (sale_key)"""

SCD2_BOOTSTRAP = """
SELECT *, NULL::VARCHAR AS sale_key, DATE '2025-08-31' AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM vendas"""

SCD2_CLASSIFY = f"""
WITH {FULL_EXTRACT_CTE}, {STRICT_CLEANING_CTES}, {CLASSIFIED_SALES_CTE}
SELECT id_venda_raw, s.sale_key, s.status_pedido, previous_status, coalesce(outcome, 'replayed') AS outcome
FROM cleaned_sales s LEFT JOIN classified USING (id_venda_raw)"""

_KEYED_UPDATES = f"SELECT *, id_venda::VARCHAR AS sale_key FROM ({STATUS_UPDATES})"
SCD2_MERGE = f"""
WITH opened AS (
    SELECT 'loaded' AS origin, seq AS origin_id, id_cliente, data_venda, valor_venda, status_pedido, sale_key,
        run_date AS valid_from, lead(run_date) OVER (PARTITION BY sale_key ORDER BY run_date, seq) AS valid_to
    FROM ({_classify_changes(_KEYED_UPDATES, "run_date, seq")}) WHERE outcome <> 'unchanged')
SELECT * EXCLUDE (id_venda) FROM ({STORED_VERSIONS_CLOSED}) UNION ALL SELECT *, valid_to IS NULL FROM opened"""

SCD2_TRACK_AMOUNTS = f"""
SELECT id_venda, row_number() OVER arrival::INT AS version_no, seq, status_pedido, valor_venda, run_date AS valid_from,
    lead(run_date) OVER arrival AS valid_to, lead(run_date) OVER arrival IS NULL AS is_current
FROM (
    FROM ({STATUS_UPDATES}) WINDOW sent AS (PARTITION BY id_venda ORDER BY run_date, seq)
    QUALIFY status_pedido IS DISTINCT FROM lag(status_pedido) OVER sent
        OR valor_venda IS DISTINCT FROM lag(valor_venda) OVER sent)
WINDOW arrival AS (PARTITION BY id_venda ORDER BY run_date, seq)"""

SCD2_CURRENT = f"SELECT {_VERSION_COLUMNS} FROM ({_CURRENT_VERSIONS})"
SCD2_AS_OF = (
    f"SELECT {_VERSION_COLUMNS}, valid_to FROM ({_select_versions_as_of('2025-07-31')})"
)

SCD2_CHANGES_BETWEEN = f"""
SELECT sale_key, CASE WHEN b.id_venda IS NULL THEN 'added' WHEN a.id_venda IS NULL THEN 'removed' ELSE 'changed' END
    AS change_kind, b.status_pedido AS status_before, a.status_pedido AS status_after
FROM ({_select_versions_as_of("2025-07-31")}) b FULL JOIN ({_select_versions_as_of("2025-08-31")}) a USING (sale_key)
WHERE sale_key IS NOT NULL AND (change_kind <> 'changed' OR status_before IS DISTINCT FROM status_after)"""

SCD2_COMPACT = f"""
WITH marked AS (
    SELECT *, (sale_key IS NOT NULL AND lag(valid_to) OVER {_VERSION_WINDOW} = valid_from
        AND lag(status_pedido) OVER {_VERSION_WINDOW} IS NOT DISTINCT FROM status_pedido) IS NOT TRUE AS starts
    FROM vendas_hist WHERE valid_to IS NULL OR valid_to > valid_from),
chained AS (SELECT *, count(*) FILTER (starts) OVER {_VERSION_WINDOW} AS chain_no FROM marked)
SELECT {_VERSION_COLUMNS}, last(valid_to) OVER whole AS valid_to, last(is_current) OVER whole AS is_current,
    count(*) OVER whole AS merged_versions,
    CASE WHEN sale_key IS NOT NULL AND chain_no = max(chain_no) OVER (PARTITION BY sale_key) THEN highest
        ELSE max(raw_sale_id) OVER whole END AS raw_sale_id
FROM chained LEFT JOIN (SELECT sale_key, max(raw_sale_id) AS highest FROM vendas_hist GROUP BY ALL) USING (sale_key)
WINDOW whole AS (
    PARTITION BY sale_key, chain_no ORDER BY valid_from, id_venda
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY starts"""

SCD2_REPAIR = f"""
SELECT {_VERSION_COLUMNS}, next_from AS valid_to, next_from IS NULL AS is_current,
    h.valid_to IS DISTINCT FROM next_from OR h.is_current <> (next_from IS NULL) AS repaired
FROM (SELECT *, if(sale_key IS NULL, NULL, lead(valid_from) OVER {_VERSION_WINDOW}) AS next_from FROM vendas_hist) h"""

SCD2_ROLLBACK = f"""
SELECT {_VERSION_COLUMNS}, CASE WHEN NOT reopened THEN valid_to END AS valid_to, is_current OR reopened AS is_current, reopened
FROM (SELECT *, (valid_to > DATE '2025-08-17') IS TRUE AS reopened FROM vendas_hist)
WHERE valid_from <= DATE '2025-08-17'"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH delivered AS (
    SELECT id_cliente, run_date, {strip("cidade")} AS city, left({strip("estado")}, 2) AS state
    FROM ({TYPED_FEED}) WHERE id_cliente IS NOT NULL AND cidade IS NOT NULL AND estado IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id_cliente, run_date)),
moves AS (
    FROM delivered WINDOW deliveries AS (PARTITION BY id_cliente ORDER BY run_date)
    QUALIFY city IS DISTINCT FROM lag(city) OVER deliveries OR state IS DISTINCT FROM lag(state) OVER deliveries)
SELECT id_cliente, run_date AS valid_from, lead(run_date) OVER (PARTITION BY id_cliente ORDER BY run_date) AS valid_to,
    city AS cidade, state AS estado, valid_to IS NULL AS is_current
FROM moves"""

SALES_WITH_ADDRESS_AS_OF = f"""
WITH sales AS (
    SELECT id_venda, id_cliente, data_venda FROM ({TYPED_FEED})
    WHERE id_venda IS NOT NULL AND id_cliente IS NOT NULL AND data_venda IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY id_venda))
SELECT s.*, coalesce(a.cidade, c.cidade) AS cidade, coalesce(a.estado, c.estado) AS estado,
    CASE WHEN a.id_cliente IS NOT NULL THEN 'history' WHEN c.id_cliente IS NOT NULL THEN 'stored' ELSE 'none' END
        AS address_source
FROM sales s
LEFT JOIN ({CUSTOMER_ADDRESS_HISTORY}) a ON a.id_cliente = s.id_cliente AND {is_valid_on("data_venda")}
LEFT JOIN clientes c ON c.id_cliente = s.id_cliente"""

STATUS_TRANSITIONS = f"""
WITH moves AS (
    SELECT sale_key, coalesce(status_pedido, 'desconhecido') AS from_status,
        lead(coalesce(status_pedido, 'desconhecido')) OVER {_VERSION_WINDOW} AS to_status,
        lead(valid_from) OVER {_VERSION_WINDOW} - valid_from AS elapsed
    FROM vendas_hist WHERE sale_key IS NOT NULL)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT sale_key) AS sale_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, sum(elapsed) / count(*) AS mean_days
FROM moves WHERE to_status IS NOT NULL GROUP BY from_status, to_status"""

TIME_IN_STATUS = f"""
WITH versions AS (
    SELECT *, lag(status_pedido) OVER {_VERSION_WINDOW} AS previous,
        greatest(least(coalesce(valid_to, DATE '2025-08-31'), DATE '2025-08-31') - valid_from, 0) AS lasted
    FROM vendas_hist WHERE sale_key IS NOT NULL)
SELECT sale_key, count(*) AS version_count,
    coalesce(sum(lasted) FILTER (status_pedido = 'em transporte'), 0)::BIGINT AS days_in_transit,
    coalesce(sum(lasted) FILTER (status_pedido = 'atrasado'), 0)::BIGINT AS days_late,
    count(*) FILTER (status_pedido = 'atrasado' AND previous IS DISTINCT FROM 'atrasado') AS late_spells,
    last(status_pedido ORDER BY valid_from, id_venda) AS last_status
FROM versions GROUP BY sale_key"""

HISTORY_DAYS = """
    SELECT unnest(generate_series(min(valid_from), DATE '2025-08-31', INTERVAL 1 DAY))::DATE AS status_date
    FROM vendas_hist"""

DAILY_STATUS_BACKLOG = f"""
SELECT status_date, coalesce(h.status_pedido, 'desconhecido') AS status_pedido, count(*) AS version_count,
    coalesce(sum(valor_venda), 0)::DECIMAL(28, 2) AS total_amount
FROM ({HISTORY_DAYS}) JOIN vendas_hist h ON {is_valid_on("status_date")} GROUP BY 1, 2"""

DELIVERY_LEAD_TIME = f"""
WITH delivered AS (
    SELECT id_cliente, (valid_from - data_venda)::INT AS lead_time FROM vendas_hist
    WHERE sale_key IS NOT NULL AND status_pedido = 'entregue' QUALIFY row_number() OVER {_VERSION_WINDOW} = 1)
SELECT coalesce(c.estado, 'desconhecido') AS estado, count(*) AS sale_count, sum(lead_time) / count(*) AS mean_days,
    list(lead_time ORDER BY lead_time)[(count(*) * 50 + 99) // 100] AS median_days,
    list(lead_time ORDER BY lead_time)[(count(*) * 90 + 99) // 100] AS p90_days, max(lead_time) AS max_days
FROM delivered JOIN clientes c USING (id_cliente) WHERE lead_time >= 0 GROUP BY 1"""
