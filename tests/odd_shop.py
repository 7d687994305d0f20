"""Generate small retail tables with every kind of data quality issue, skewed toward one customer and one sale.

All names, emails and malformed values are synthetic. Values are sampled from short lists to produce duplicate keys,
tied totals, and dates on the boundaries of the reporting windows.
"""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from vendaval.schemas import FEED_COLUMNS

NAMES = [
    "Ana Lima",
    "Ana Lima",
    " ana LIMA\t",
    "Bia d'ávila-sá",
    'Caio, o "Breve"',
    "Duda\nMelo",
    "Жура 森🌻",
    "Éva Reis",
    "Zeca\\",
    "x" * 3000,
    "",
    "\xa0",
    "NA",
    None,
]
EMAILS = [
    *(f"p{number}@loja.example" for number in range(24)),
    "P1@Loja.example",
    " p2@loja.example\xa0",
    "p3@loja",
    "pé@loja.example",
    "p4.loja.example",
    "sem_email@dominio.com",
    " NaN ",
    "nan",
    "  ",
    "",
    None,
    None,
]
CITIES = ["Natal", "Natal", " Natal ", "Recife", "São Luís", " ", "", "null", None]
STATES = ["RN", "RN", " RN ", "rn", "PE", "Pernambuco", "Á B", "desconhecido", "", None]
SOURCE_STATUSES = [
    "concluído",
    " FINALIZADO\t",
    "finalizado",
    "pendente",
    "Em Trânsito\xa0",
    "encaminhado",
    "atrasado",
    "atrasado",
    "Atrasado",
    "entregue",
    "concluido",
    "concluÃ\xaddo",
    "N/A",
    None,
]
STATUSES = [
    *["entregue"] * 4,
    *["atrasado"] * 4,
    *["em transporte"] * 2,
    "ATRASADO",
    " entregue",
    "desconhecido",
    "",
    None,
]
BAD_DATES = [
    "2025-02-30",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2026-10-20",
    "20/10/2025",
    "31/02/2025",
    "2025-10-2",
    "2025-10-20 23:59:59",
    "2025-10-20 24:00:00",
    "2025-10-20T10:00:00",
    "２０２５-10-20",
    "ontem",
    "None",
    " ",
    None,
]
AMOUNT_TEXTS = [
    *["10.00", "10", "12.5", "12.50", "\t99.99\xa0", "0", "100000", "100000.01"] * 3,
    "9999999999999999.99",
    "10000000000000000",
    "-0.01",
    "1.234",
    "12,50",
    "1e3",
    "+5",
    "5.",
    "NaN",
    "",
    None,
]
AMOUNTS = [
    *map(
        Decimal,
        ["10", "10", "12.50", "20", "0", "-5", "100000.01", "9999999999999999.99"],
    ),
    None,
]
DELIVERY_DAYS = [date(2025, 9, 14), date(2025, 10, 1), date(2025, 10, 26)]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed_id(max_id: int) -> int | None:
        return choice([1, 1, 1, None, *(rng.randint(-1, max_id) for _ in range(6))])

    def sample_unique_ids(count: int) -> list[int]:
        return rng.sample([*range(-1, count), 2**40, 2**53 + 1], count)

    def sample_date(as_of: date) -> date:
        return as_of - timedelta(
            choice([-2, 0, 1, 6, 7, 8, 14, 29, 30, 31, 45, 60, rng.randrange(70)])
        )

    def make_customer() -> dict:
        return {
            "nome": choice(NAMES),
            "email": choice(EMAILS),
            "cidade": choice(CITIES),
            "estado": choice(STATES),
        }

    def make_sale(as_of: date, statuses: list) -> dict:
        sale_date = choice([sample_date(as_of)] * 9 + [None])
        return {
            "data_venda": sale_date,
            "valor_venda": choice(AMOUNTS),
            "status_pedido": choice(statuses),
        }

    def make_sale_key() -> str | None:
        sale_id = sample_skewed_id(60)
        return (
            None
            if sale_id is None
            else choice([str(sale_id)] * 9 + [f" {sale_id} ", "", f"raw-{sale_id}"])
        )

    def make_feed_record(run_date: date) -> dict:
        raw_date = choice(
            [str(sample_date(run_date))] * 5
            + [f"\xa0{sample_date(run_date)} ", choice(BAD_DATES)]
        )
        fields = {
            "data_venda": raw_date,
            "valor_venda": choice(AMOUNT_TEXTS),
            "status_pedido": choice(SOURCE_STATUSES),
        }
        return {
            "id_cliente": sample_skewed_id(45),
            **make_customer(),
            "id_venda": sample_skewed_id(260),
            **fields,
        }

    def make_scd2_fields() -> dict:
        start = sample_date(date(2025, 8, 31))
        end = choice(
            [
                None,
                None,
                start,
                sample_date(date(2025, 8, 31)),
                start + timedelta(choice([1, 7, 14, 15])),
            ]
        )
        is_current = (end is None) != (rng.random() < 0.1)
        raw_sale_id = choice([None, rng.randrange(150)])
        return {
            "valid_from": start,
            "valid_to": end,
            "is_current": is_current,
            "raw_sale_id": raw_sale_id,
        }

    def make_feed_file(file_id: int) -> dict:
        header = rng.sample(FEED_COLUMNS, choice([9, 9, 9, 8])) + choice(
            [[], [], ["obs"], ["nome"], ["Nome", ""]]
        )
        buffer = io.StringIO()
        newline = choice(["\n", "\r\n"])
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=choice(",,,,,,,;"),
            lineterminator=newline,
            quoting=quoting,
        )
        buffer.write(choice(["", "", newline]))
        writer.writerow(header)
        for _ in range(choice([0, 3, 12, 12])):
            fields = make_feed_record(DELIVERY_DAYS[0]) | {
                "id_venda": choice([7, "12.0", " 8 ", "12.5", "-3", "9" * 19, None])
            }
            record = [fields.get(name, "x") for name in header]
            writer.writerow(
                choice([record] * 8 + [record[:-1], [*record, "y"], [], [" "]])
            )
        encoding = choice(["UTF-8", "ISO-8859-1"])
        content = (
            buffer.getvalue()
            .removesuffix(choice(["", newline]))
            .encode(choice([encoding] * 5 + ["latin1"]), "replace")
        )
        content = choice(
            [content] * 6
            + [b"\xef\xbb\xbf" + content, choice([b"", b"\r\n\n", b"\xef\xbb\xbf"])]
        )
        return {
            "file_id": file_id,
            "run_date": DELIVERY_DAYS[0],
            "file_encoding": encoding,
            "file_bytes": content,
        }

    feed_files = [make_feed_file(file_id) for file_id in range(60)]
    arrivals = [
        (seq, choice(DELIVERY_DAYS))
        for seq in rng.sample(range(-(10**15), 10**15), 500)
    ]
    return {
        "novas_vendas": [
            {"seq": seq, "run_date": run_date, **make_feed_record(run_date)}
            for seq, run_date in arrivals
        ],
        "feed_files": feed_files + feed_files[:10],
        "clientes_raw": [
            {
                "id_cliente_raw": key,
                **make_customer(),
                "flag_valid": choice([True, False]),
            }
            for key in sample_unique_ids(30)
        ],
        "vendas_raw": [
            {
                "id_venda_raw": key,
                "id_cliente_raw": sample_skewed_id(34),
                "flag_valid": choice([True, False]),
            }
            | {"sale_key": make_sale_key()}
            | make_sale(choice([date(2025, 9, 7), date(2025, 10, 26)]), SOURCE_STATUSES)
            for key in sample_unique_ids(300)
        ],
        "clientes": [
            {"id_cliente": key, **make_customer()} for key in sample_unique_ids(30)
        ],
        "vendas": [
            {
                "id_venda": key,
                "id_cliente": sample_skewed_id(34),
                **make_sale(date(2025, 8, 31), STATUSES),
            }
            for key in sample_unique_ids(220)
        ],
        "vendas_hist": [
            {
                "id_venda": key,
                "id_cliente": sample_skewed_id(34),
                "sale_key": make_sale_key(),
            }
            | make_sale(date(2025, 8, 31), STATUSES)
            | make_scd2_fields()
            for key in sample_unique_ids(300)
        ],
    }
