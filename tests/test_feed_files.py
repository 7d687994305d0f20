from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import configured, line, collect_sorted_rows, write_csv
from vendaval.errors import MissingColumnsError
from vendaval.jobs import direct
from vendaval.schemas import FEED_COLUMNS, TEXT_FIELDS
from vendaval.sources.feed import Inbox, read_feed
from vendaval.streaming.ingest import insert_first_seen

READ_ERRORS = (PySparkException, Py4JJavaError)


def test_columns_are_resolved_by_name(spark, tmp_path):
    record = line(nome=' Ana, a "Breve"\nLima ', id_venda="12.0", obs="ignored")
    path = write_csv(tmp_path / "feed.csv", [record], columns=sorted(record))
    assert read_feed(spark, path).first().asDict() == {
        "seq": 1,
        **line(nome=record["nome"], id_venda=12),
    }


@pytest.mark.parametrize(
    ("written_as", "read_as"),
    [("latin1", "latin1"), ("utf-8", "utf8"), ("utf-8-sig", "UTF-8")],
)
def test_encodings(spark, tmp_path, written_as, read_as):
    path = write_csv(
        tmp_path / "feed.csv", [line(status_pedido="concluído")], written_as
    )
    assert collect_sorted_rows(
        read_feed(spark, path, read_as), "id_cliente", "status_pedido"
    ) == [(1, "concluído")]


def test_only_id_columns_are_optional(spark, tmp_path):
    path = write_csv(tmp_path / "no_ids.csv", [line()], columns=TEXT_FIELDS)
    assert collect_sorted_rows(read_feed(spark, path), "id_cliente", "id_venda") == [
        (None, None)
    ]
    with pytest.raises(MissingColumnsError, match="nome"):
        read_feed(
            spark,
            write_csv(tmp_path / "no_name.csv", [line()], columns=TEXT_FIELDS[1:]),
        )


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_seq_follows_filename_and_line_order(spark, tmp_path, partitions):
    for name, sale_ids in {
        "c": range(301, 320),
        "a": range(1, 3),
        "b": range(3, 301),
    }.items():
        write_csv(
            tmp_path / "feed" / f"{name}.csv",
            [line(id_venda=sale_id) for sale_id in sale_ids],
        )
    with configured(spark, {"spark.sql.files.minPartitionNum": partitions}):
        feed = read_feed(spark, str(tmp_path / "feed"))
        assert collect_sorted_rows(feed, "seq", "id_venda") == [
            (seq, seq) for seq in range(1, 320)
        ]


def test_large_file_without_multiline_records_is_split_across_tasks(spark, tmp_path):
    path = write_csv(
        tmp_path / "feed.csv",
        [line(id_venda=sale_id, nome="Sá, Inês") for sale_id in range(1, 501)],
        "latin1",
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        feed = read_feed(spark, path, "latin1")
    assert (
        spark.read.parquet(*feed.inputFiles()).select("_split").distinct().count() > 5
    )
    assert collect_sorted_rows(feed, "seq", "id_venda", "nome") == [
        (seq, seq, "Sá, Inês") for seq in range(1, 501)
    ]


def test_files_with_different_headers_load_together(spark, tmp_path):
    headers = {
        "a": FEED_COLUMNS,
        "b c": sorted(FEED_COLUMNS),
        "d": FEED_COLUMNS,
        "e": ("obs", *FEED_COLUMNS, "nome"),
    }
    for name, columns in headers.items():
        write_csv(
            tmp_path / "feed" / f"{name}.csv", [line(cidade=name)], columns=columns
        )
    rows = [
        row.asDict()
        for row in read_feed(spark, str(tmp_path / "feed")).orderBy("seq").collect()
    ]
    assert rows == [
        {"seq": seq, **line(cidade=name)} for seq, name in enumerate(headers, 1)
    ]


# Synthetic malformed records: an unquoted comma in a name, an unquoted decimal comma, and a truncated line.
@pytest.mark.parametrize(
    "ragged",
    [
        "1,Lima, Ana,ana@x.example,Natal,RN,2,2025-10-20,10.00,pendente",
        '1,"Ana\nLima",ana@x.example,Natal,RN,2,2025-10-20,80,50,pendente',
        "1,Ana,ana@x.example,Natal,RN,2",
    ],
)
def test_field_count_mismatch_fails_batch_and_stream(
    spark, warehouse, tmp_path, ragged
):
    path = tmp_path / "inbox" / "run_date=2025-10-26" / "feed.csv"
    write_csv(path, [line()])
    with path.open("a", newline="") as stream:
        stream.write(f"{ragged}\r\n")
    with pytest.raises(READ_ERRORS, match="FAILED_READ_FILE"):
        direct.load(warehouse, str(path))
    with pytest.raises(READ_ERRORS, match="FAILED_READ_FILE"):
        insert_first_seen(
            warehouse, Inbox(spark, str(tmp_path / "inbox"))
        ).awaitTermination()
    assert warehouse.tables() == []


def test_null_seq_raises(spark, tmp_path):
    path = write_csv(tmp_path / "feed.csv", [line(seq=1), line(seq=None)])
    with pytest.raises(READ_ERRORS, match="seq"):
        read_feed(spark, path).collect()


def test_missing_delivery_is_empty_and_corrupt_delivery_raises(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path))
    write_csv(tmp_path / "run_date=2025-10-12" / "feed.csv", [line()])
    # Simulate a corrupt file by writing plain text with a .gz extension.
    write_csv(tmp_path / "run_date=2025-10-19" / "feed.csv.gz", [line()])
    missing_df = inbox.read(date(2025, 10, 5))
    assert missing_df.isEmpty()
    assert missing_df.dtypes == inbox.read(date(2025, 10, 12)).dtypes
    with pytest.raises(READ_ERRORS):
        inbox.read(date(2025, 10, 19)).collect()
