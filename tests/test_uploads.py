"""Tests for the uploads reader, using Python's CSV parser as the reference."""

import csv
import io
import re
from datetime import date

import pytest

from tests.line_by_line import (
    CUSTOMER_COLUMNS,
    STATUS_SYNONYMS,
    ReferenceWarehouse,
    fold,
    strip,
    typed,
)
from tests.support import (
    assert_same_rows,
    line,
    read_table,
    collect_sorted_rows,
    write_csv,
)
from vendaval.jobs.intake import ingest_uploads, load_upload_folder
from vendaval.queries import feeds, loads
from vendaval.schemas import FEED_COLUMNS, SOURCE_ID_COLUMNS, TEXT_FIELDS
from vendaval.sources.uploads import (
    check_headers,
    read_large_uploads,
    read_upload_folder,
)


@pytest.fixture
def files(snapshot):
    return {upload["file_id"]: upload for upload in read_table(snapshot, "feed_files")}


def parse(upload, encoding=None):
    text = (
        upload["file_bytes"]
        .removeprefix(b"\xef\xbb\xbf")
        .decode(encoding or upload["file_encoding"], "replace")
    )
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, records


def parse_upload_records(upload, encoding=None):
    header, records = parse(upload, encoding)
    for record_no, record in enumerate(records, 1):
        if len(record) == len(header) and set(TEXT_FIELDS) <= set(header):
            fields = {
                name: record[header.index(name)] if name in header else ""
                for name in FEED_COLUMNS
            }
            id_matches = {
                name: re.fullmatch(r"([0-9]{1,18})(\.0)?", strip(fields[name]))
                for name in SOURCE_ID_COLUMNS
            }
            yield {"record_no": record_no} | typed(fields) | {
                name: match and int(match[1]) for name, match in id_matches.items()
            }


def test_records_match_python_csv_parser(spark, snapshot, files):
    expected = [
        (file_id, *record.values())
        for file_id, upload in files.items()
        for record in parse_upload_records(upload)
    ]
    assert_same_rows(feeds.scan_feed_files(spark, snapshot).collect(), expected)


def test_upload_load_matches_row_by_row_reference(spark, snapshot, files):
    feed = [
        record | {"run_date": upload["run_date"], "seq": (file_id, record["record_no"])}
        for file_id, upload in files.items()
        for record in parse_upload_records(upload)
    ]
    history_df = loads.load_branch_uploads(spark, snapshot).drop(
        "id_venda", "id_cliente"
    )
    assert_same_rows(
        history_df.collect(), ReferenceWarehouse(snapshot, feed).versions()
    )


def test_header_validation_results(spark, snapshot, files):
    expected = []
    for file_id, upload in files.items():
        header, records = parse(upload)
        missing = ",".join(name for name in FEED_COLUMNS if name not in header)
        verdict = (
            "empty"
            if not header
            else "missing_columns" if missing else "ok" if records else "no_records"
        )
        extra_count = sum(name not in FEED_COLUMNS for name in header)
        expected.append(
            (file_id, verdict, missing, extra_count, None if missing else len(records))
        )
    assert_same_rows(feeds.feed_header_check(spark, snapshot).collect(), expected)


def test_audit_counts_records_corrupted_by_latin1_decoding(spark, snapshot, files):
    expected = []
    for file_id, upload in files.items():
        decodings = list(parse_upload_records(upload)), list(
            parse_upload_records(upload, "latin1")
        )
        text_columns = (*CUSTOMER_COLUMNS, "status_pedido")
        corrupted_count = sum(
            any(original[name] != latin1[name] for name in text_columns)
            for original, latin1 in zip(*decodings, strict=True)
        )
        mapped_counts = (
            sum(fold(record["status_pedido"]) in STATUS_SYNONYMS for record in records)
            for records in decodings
        )
        if decodings[0]:
            expected.append(
                (
                    file_id,
                    upload["file_encoding"],
                    len(decodings[0]),
                    corrupted_count,
                    *mapped_counts,
                )
            )
    assert_same_rows(feeds.latin1_damage_audit(spark, snapshot).collect(), expected)


def test_mixed_uploads_are_routed_to_valid_malformed_and_rejected_tables(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "uploads"
    write_csv(folder / "utf8.csv", [line(nome="João")])
    write_csv(
        folder / "north" / "latin1.csv",
        [line(nome="Inês")],
        "latin1",
        sorted(FEED_COLUMNS),
    )
    write_csv(
        folder / "no_email.csv",
        [line()],
        columns=[name for name in FEED_COLUMNS if name != "email"],
    )
    with (folder / "utf8.csv").open("a", encoding="utf-8") as csv_file:
        csv_file.write("só,dois\n")

    assert collect_sorted_rows(
        ingest_uploads(warehouse, read_upload_folder(spark, str(folder))), "nome"
    ) == [("Inês",), ("João",)]
    assert collect_sorted_rows(warehouse.read("malformed_records")) == [
        (f"file:{folder}/utf8.csv", 2, 9, ["só", "dois"])
    ]
    assert collect_sorted_rows(warehouse.read("refused_files")) == [
        (f"file:{folder}/no_email.csv", "email")
    ]


def test_large_files_use_csv_reader(warehouse, tmp_path):
    write_csv(tmp_path / "in" / "small.csv", [line()])
    write_csv(
        tmp_path / "in" / "large one.csv",
        [line(id_venda=2, email="ines@x", nome="Inês")] * 9,
        "latin1",
    )
    load_upload_folder(
        warehouse, str(tmp_path / "in"), date(2025, 10, 26), large_bytes=400
    )
    assert collect_sorted_rows(warehouse.read("uploaded_feed"), "id_venda") == [
        (1,),
        *[(2,)] * 9,
    ]
    assert collect_sorted_rows(warehouse.read("ledger"), "rows_staged") == [(10,)]
    assert collect_sorted_rows(warehouse.read("clientes"), "nome") == [
        ("Ana Lima",),
        ("Inês",),
    ]


def test_large_file_load_preserves_file_order_and_reports_malformed_records(
    warehouse, tmp_path
):
    write_csv(tmp_path / "in" / "a.csv", [line(status_pedido="atrasado")] * 9)
    write_csv(tmp_path / "in" / "b.csv", [line(status_pedido="concluído")])
    with (tmp_path / "in" / "a.csv").open("a", encoding="utf-8") as csv_file:
        csv_file.write("só,dois\n")  # Synthetic record with too few fields.
    load_upload_folder(
        warehouse, str(tmp_path / "in"), date(2025, 10, 26), large_bytes=400
    )
    assert collect_sorted_rows(
        warehouse.read("malformed_records"), "record_no", "fields"
    ) == [(10, ["só", "dois"])]
    assert collect_sorted_rows(
        warehouse.read("vendas_hist").where("is_current"), "status_pedido"
    ) == [("entregue",)]


def test_small_and_large_file_readers_produce_same_tables(
    spark, warehouse, tmp_path, files
):
    header = ",".join(FEED_COLUMNS).encode()
    valid_record = b'1,"a""\r\nb",3,4,5,6,7,8,"9"'
    # Synthetic malformed files.
    contents = [
        b"\xef\xbb\xbf\r\n"
        + b"\r\n".join(
            [
                header,
                valid_record,
                b"",
                b"alone",
                b'"a,b"',
                b" ",
                valid_record + b",x",
                b'1,"cut',
            ]
        ),
        b"\n".join(
            [
                header,
                b"#1,2",
                b'""',
                b'5" disk,"a"b',
                valid_record,
                b'1,"open',
                b"1,2,3,4,5,6,7,8,9",
            ]
        ),
        b"\n\n",
        *(upload["file_bytes"] for upload in files.values()),
    ]
    (folder := tmp_path / "in").mkdir()
    for index, content in enumerate(contents):
        (folder / f"{index} a+b.csv").write_bytes(content)
    uploads_df = read_upload_folder(spark, str(folder))
    large_file_warehouse = warehouse.child("large")
    ingest_uploads(warehouse, uploads_df)
    ingest_uploads(
        large_file_warehouse,
        uploads_df.limit(0),
        read_large_uploads(spark, str(folder), above=0),
    )
    for name in ("uploaded_feed", "refused_files", "malformed_records"):
        assert collect_sorted_rows(
            large_file_warehouse.read(name)
        ) == collect_sorted_rows(warehouse.read(name))


def test_large_fields_and_unclosed_quotes_do_not_fail_job(spark, warehouse, tmp_path):
    long_name = 'a""\n,' * 200_000
    write_csv(tmp_path / "in" / "long.csv", [line(nome=long_name)])
    # Synthetic file truncated inside a quoted field.
    (tmp_path / "in" / "cut.csv").write_text(",".join(FEED_COLUMNS) + '\n1,"Ana')
    uploads_df = read_upload_folder(spark, str(tmp_path / "in"))
    assert collect_sorted_rows(ingest_uploads(warehouse, uploads_df), "nome") == [
        (long_name,)
    ]
    assert collect_sorted_rows(check_headers(uploads_df), "verdict") == [
        ("ok",),
        ("ok",),
    ]
