"""Schemas for the feed and the stored tables.

Names follow the shop's Portuguese terminology: a *cliente* is a customer and a *venda* is a sale.
"""

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

CUSTOMER_FIELDS = ("nome", "email", "cidade", "estado")
SALE_FIELDS = ("data_venda", "valor_venda", "status_pedido")
TEXT_FIELDS = (*CUSTOMER_FIELDS, *SALE_FIELDS)
SOURCE_ID_COLUMNS = ("id_cliente", "id_venda")

FEED_COLUMNS = ("id_cliente", *CUSTOMER_FIELDS, "id_venda", *SALE_FIELDS)
CUSTOMER_COLUMNS = ("id_cliente", *CUSTOMER_FIELDS)
SALE_COLUMNS = ("id_venda", "id_cliente", *SALE_FIELDS)
VERSION_COLUMNS = (*SALE_COLUMNS, "sale_key", "valid_from", "valid_to", "is_current")

_CUSTOMER_DDL = "nome string, email string, cidade string, estado string"
_SALE_DDL = f"data_venda date, valor_venda {AMOUNT_TYPE}, status_pedido string"

FEED_SCHEMA = (
    f"seq bigint, run_date date, id_cliente bigint, {_CUSTOMER_DDL}, "
    "id_venda bigint, data_venda string, valor_venda string, status_pedido string"
)
UPLOADS_SCHEMA = (
    "file_id bigint, run_date date, file_encoding string, file_bytes binary"
)

# The staging layer (*_raw) retains all ingested data, valid or not; reports read from the curated layer.
STORED_TABLES = {
    "clientes_raw": f"id_cliente_raw bigint, {_CUSTOMER_DDL}, flag_valid boolean",
    "vendas_raw": f"id_venda_raw bigint, id_cliente_raw bigint, {_SALE_DDL}, flag_valid boolean, sale_key string",
    "clientes": f"id_cliente bigint, {_CUSTOMER_DDL}",
    "vendas": f"id_venda bigint, id_cliente bigint, {_SALE_DDL}",
    "vendas_hist": (
        f"id_venda bigint, id_cliente bigint, {_SALE_DDL}, sale_key string, "
        "valid_from date, valid_to date, is_current boolean, raw_sale_id bigint"
    ),
}

# Schemas for tables that jobs read before their first write.
DERIVED_TABLES = {
    "ledger": (
        "run_date date, rows_staged bigint, rows_extracted bigint, sales_valid bigint, customers_inserted bigint, "
        "versions_opened bigint, versions_closed bigint, history_rows bigint, lines_set_aside bigint"
    ),
    "run_log": "run_no int, job string, run_date date, metric string, row_count bigint",
    "feed_trace": (
        "seq bigint, run_date date, id_venda bigint, id_venda_raw bigint, fate string, decided_on date, reasons string"
    ),
    "customer_aliases": f"retired_id bigint, id_cliente bigint, {_CUSTOMER_DDL}",
    "status_events": "seq bigint, id_venda bigint, run_date date, old_status string, new_status string, change_no int",
    "sale_states": "id_venda bigint, seq bigint, state struct<data_venda: date, late: boolean>",
    "daily_counts": "data_venda date, sale_count bigint, qtd_atrasos bigint",
    "counted_sales": f"id_venda bigint, id_cliente bigint, week_start date, valor_venda {AMOUNT_TYPE}",
    "weekly_revenue": f"week_start date, id_cliente bigint, total_vendas {TOTAL_TYPE}, qtd_compras bigint",
    "booked_sales": f"id_venda bigint, run_date date, seq bigint, {_SALE_DDL}",
    "latest_delivery": "run_date date",
    "open_days": f"data_venda date, status_pedido string, sale_count bigint, priced_count bigint, total_vendas {TOTAL_TYPE}",
    "settled_days": f"data_venda date, status_pedido string, sale_count bigint, total_vendas {TOTAL_TYPE}",
}
DECLARED_TABLES = STORED_TABLES | DERIVED_TABLES
