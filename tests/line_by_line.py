"""The shop's rules in plain Python, one line at a time, to check the distributed jobs against."""

import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import count, groupby

from tests.support import read_table

# Python counts four separator controls as space that Unicode does not.
WHITESPACE = "".join(
    sorted(set(filter(str.isspace, map(chr, range(0x3001)))) - set("\x1c\x1d\x1e\x1f"))
)
STATUS_SYNONYMS = {
    "concluído": "entregue",
    "finalizado": "entregue",
    "pendente": "em transporte",
    "em trânsito": "em transporte",
    "encaminhado": "em transporte",
    "atrasado": "atrasado",
}
CUSTOMER_COLUMNS = ("nome", "email", "cidade", "estado")
SALE_COLUMNS = ("data_venda", "valor_venda", "status_pedido")


def strip(text):
    return text and text.strip(WHITESPACE)


def fold(text):
    return text and strip(text).lower()


def title(text):
    runs = (
        (letters, "".join(run)) for letters, run in groupby(strip(text), str.isalpha)
    )
    return "".join(
        run[0].upper() + run[1:].lower() if letters else run for letters, run in runs
    )


def state_code(text):
    return text and strip(text)[:2]


def to_date(text):
    try:
        shaped = re.fullmatch(r"\d{4}-\d\d-\d\d", strip(text or ""), re.ASCII)
        return shaped and date.fromisoformat(shaped[0])
    except ValueError:
        return None


def to_amount(text):
    return (
        Decimal(strip(text))
        if re.fullmatch(r"-?\d{1,16}(\.\d\d?)?", strip(text or ""), re.ASCII)
        else None
    )


def typed(line):
    tokens = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
    present = {name: None if value in tokens else value for name, value in line.items()}
    return present | {
        "data_venda": to_date(line["data_venda"]),
        "valor_venda": to_amount(line["valor_venda"]),
    }


def generate_next_ids(rows, column):
    return count(max((row[column] for row in rows), default=0) + 1)


class ReferenceWarehouse:
    """A snapshot's tables after each delivery of a typed feed, by default its own, has been applied in turn."""

    def __init__(self, folder, feed=None):
        self.staged_customers = read_table(folder, "clientes_raw")
        self.staged_sales = sorted(
            read_table(folder, "vendas_raw"), key=lambda sale: sale["id_venda_raw"]
        )
        self.customers = read_table(folder, "clientes")
        self.history = [
            row | {"origin": ("stored", row["id_venda"])}
            for row in read_table(folder, "vendas_hist")
        ]
        self.ledger = []
        self.decisions = defaultdict(list)
        feed = feed or map(typed, read_table(folder, "novas_vendas"))
        feed = sorted(feed, key=lambda line: (line["run_date"], line["seq"]))
        for day, lines in groupby(feed, lambda line: line["run_date"]):
            self.run(day, list(lines))

    def run(self, day, lines):
        self.stage(lines)
        extract = [
            sale
            for sale in self.staged_sales
            if (sale["data_venda"] or date.min) > day - timedelta(30)
        ]
        people, sales = self.validate(extract)
        customers_before = len(self.customers)
        history_before = len(self.history)
        closed = self.version(day, sales, self.insert(people))
        outcomes = {
            "rejected": extract,
            "no_change": sales,
            "versioned": self.history[history_before:],
        }
        for fate, rows in outcomes.items():
            for row in rows:
                self.decisions[row["id_venda_raw"], fate].append(day)
        inserted = len(self.customers) - customers_before
        opened = len(self.history) - history_before
        self.ledger.append(
            (
                day,
                len(lines),
                len(extract),
                len(sales),
                inserted,
                opened,
                closed,
                len(self.history),
            )
        )

    def stage(self, lines):
        by_email = defaultdict(list)
        new_ids = generate_next_ids(self.staged_customers, "id_cliente_raw")
        for stored in self.staged_customers:
            by_email[stored["email"]].append(stored)
        for combination in dict.fromkeys(
            tuple(line[name] for name in CUSTOMER_COLUMNS) for line in lines
        ):
            person = dict(zip(CUSTOMER_COLUMNS, combination, strict=True)) | {
                "estado": state_code(combination[-1])
            }
            if person["email"] is not None and by_email[person["email"]]:
                for stored in by_email[person["email"]]:
                    stored.update(person)
            else:
                self.staged_customers.append(person | {"id_cliente_raw": next(new_ids)})
                by_email[person["email"]].append(self.staged_customers[-1])
        for line, sale_id in zip(
            lines, generate_next_ids(self.staged_sales, "id_venda_raw"), strict=False
        ):
            customer = (
                min(row["id_cliente_raw"] for row in by_email[line["email"]])
                if strip(line["email"])
                else None
            )
            key = None if line["id_venda"] is None else str(line["id_venda"])
            self.staged_sales.append(
                line
                | {"id_venda_raw": sale_id, "id_cliente_raw": customer, "sale_key": key}
            )

    def validate(self, extract):
        staged = {person["id_cliente_raw"]: person for person in self.staged_customers}
        people, sales = [], []
        for sale in extract:
            person = staged.get(sale["id_cliente_raw"])
            if (
                not person
                or "@" not in (person["email"] or "")
                or not strip(person["nome"])
            ):
                continue
            people.append(
                {"nome": title(person["nome"]), "email": fold(person["email"])}
            )
            status = STATUS_SYNONYMS.get(fold(sale["status_pedido"]))
            if status and sale["valor_venda"] is not None and sale["valor_venda"] >= 0:
                key = strip(sale["sale_key"]) or f"raw-{sale['id_venda_raw']}"
                sales.append(
                    sale
                    | {
                        "status_pedido": status,
                        "sale_key": key,
                        "email": people[-1]["email"],
                    }
                )
        return people, sales

    def insert(self, people):
        highest_first = sorted(
            self.customers, key=lambda customer: -customer["id_cliente"]
        )
        id_by_email = {
            customer["email"]: customer["id_cliente"] for customer in highest_first
        }
        new_ids = generate_next_ids(self.customers, "id_cliente")
        for person in people:
            if person["email"] not in id_by_email:
                id_by_email[person["email"]] = next(new_ids)
                self.customers.append(
                    person | {"id_cliente": id_by_email[person["email"]]}
                )
        return id_by_email

    def version(self, day, sales, id_by_email):
        by_key, closed = defaultdict(list), 0
        for stored in sorted(self.history, key=lambda version: version["id_venda"]):
            by_key[stored["sale_key"]].append(stored)
        new_ids = generate_next_ids(self.history, "id_venda")
        for sale in sales:
            versions, position = by_key[sale["sale_key"]], sale["id_venda_raw"]
            current = [version for version in versions if version["is_current"]]
            replayed = any(
                row["raw_sale_id"] is not None and row["raw_sale_id"] >= position
                for row in versions
            )
            if replayed or (
                current and current[-1]["status_pedido"] == sale["status_pedido"]
            ):
                continue
            for version in current:
                version.update(valid_to=day, is_current=False)
            closed += len(current)
            ids = {
                "id_venda": next(new_ids),
                "id_cliente": id_by_email[sale["email"]],
                "raw_sale_id": position,
            }
            dates = {"valid_from": day, "valid_to": None, "is_current": True}
            versions.append(sale | ids | dates | {"origin": ("loaded", position)})
            self.history.append(versions[-1])
        return closed

    def versions(self):
        """Each version with its customer's name and email, without the generated ids."""
        people = {
            customer["id_cliente"]: (customer["nome"], customer["email"])
            for customer in self.customers
        }
        values = (*SALE_COLUMNS, "sale_key", "valid_from", "valid_to", "is_current")
        return [
            (
                *row["origin"],
                *people.get(row["id_cliente"], (None, None)),
                *(row[name] for name in values),
            )
            for row in self.history
        ]

    def fates(self):
        """Each feed line with its staging id, what became of it, and when."""

        def fate(sale):
            for name, which in (("versioned", 0), ("no_change", 0), ("rejected", -1)):
                if days := self.decisions[sale["id_venda_raw"], name]:
                    return name, days[which]
            return "too_old" if sale["data_venda"] else "undated", sale["run_date"]

        lines = (sale for sale in self.staged_sales if "seq" in sale)
        return [
            (
                sale["seq"],
                sale["run_date"],
                sale["id_venda"],
                sale["id_venda_raw"],
                *fate(sale),
            )
            for sale in lines
        ]
