import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc, parquet

from everwas import columns as c
from everwas import create_history, run_load
from everwas.jobs.landing import land_extract_files, rejected_lines_table
from everwas.servicedesk.tables import TICKET, TICKET_EXTRACT_FORMAT
from everwas.sources.extracts import (
    ExtractFormat,
    read_extracts,
    to_landing,
    write_lines,
)
from everwas.streaming.arrivals import stream_extract_files
from tests.building import ITEM, remove_last_commit, create_df, read_stored_shorthand
from tests.comparing import to_multiset

EXTRACT_FORMAT = ExtractFormat(ITEM, "id bigint, ts bigint, name string", "shop", "job")
LINES_SCHEMA = "file_path string, line_text string"
VALID_PATH = "item/east/20240104T000000_1.txt"
LONG_ENVIRONMENT = "\N{CJK UNIFIED IDEOGRAPH-6771}" * 60


def drop(root: Path, relative_path: str, text: str) -> None:
    (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (root / relative_path).write_bytes(text.encode())


def test_extract_directory_is_landed_once_and_can_be_loaded(warehouse, tmp_path):
    root = tmp_path / "in box+%20"
    # The malformed lines are synthetic test data.
    drop(
        root,
        VALID_PATH,
        "\N{BYTE ORDER MARK}id|ts|name\r\n1|1| padded \r\n\r\n|1|a\r\n2|1.5|a\r\n3|1|a|b",
    )
    drop(root, "item/far west+/20240105T000000_2.txt", "1|2|\n")
    drop(root, VALID_PATH + ".tmp", "4|1|a\n")
    for _ in range(2):
        land_extract_files(warehouse, EXTRACT_FORMAT, str(root), "it's {one} run")
    assert to_multiset(
        warehouse.read("item_incr").select(
            "id", "name", c.FILE_NAME, c.FILE_TIME, c.EXTRACT_RUN
        )
    ) == {
        (1, " padded ", VALID_PATH, datetime(2024, 1, 4), "it's {one} run"): 1,
        (
            1,
            None,
            "item/far west+/20240105T000000_2.txt",
            datetime(2024, 1, 5),
            "it's {one} run",
        ): 1,
    }
    assert to_multiset(
        warehouse.read(rejected_lines_table(ITEM)).select("line_text", "reason")
    ) == {
        ("", "field_count"): 1,
        ("|1|a", "missing_value"): 1,
        ("2|1.5|a", "bad_value"): 1,
        ("3|1|a|b", "field_count"): 1,
        ("4|1|a", "bad_path"): 1,
    }
    create_history(warehouse, ITEM)
    run_load(warehouse, ITEM)
    assert read_stored_shorthand(warehouse) == {1: "1@4", (1, "far west+"): "2@5"}
    assert warehouse.read("item_incr").isEmpty()


@pytest.mark.parametrize(("suffix", "writer"), [("parquet", parquet), ("orc", orc)])
def test_columnar_extracts_derive_lineage_from_file_paths(
    warehouse, tmp_path, suffix, writer
):
    file_path = VALID_PATH.replace("txt", suffix)
    drop(tmp_path, f"{file_path}.tmp", "half a file")
    arrow_table = pa.table({"id": [1, None], "ts": [1, 2], "name": ["a|b", "c"]})
    writer.write_table(arrow_table, tmp_path / file_path)
    writer.write_table(arrow_table.slice(0, 1), tmp_path / f"stray.{suffix}")
    land_extract_files(
        warehouse, replace(EXTRACT_FORMAT, suffix=suffix), str(tmp_path), "run"
    )
    landed_df = warehouse.read("item_incr").select(
        "name", c.FILE_NAME, c.FILE_TIME, c.ENVIRONMENT
    )
    assert to_multiset(landed_df) == {
        ("a|b", file_path, datetime(2024, 1, 4), "east"): 1
    }
    assert to_multiset(
        warehouse.read(rejected_lines_table(ITEM)).select("line_text", "reason")
    ) == {
        ('{"ts":2,"name":"c"}', "missing_value"): 1,
        ('{"id":1,"ts":1,"name":"a|b"}', "bad_path"): 1,
    }


def test_parses_typed_fields_with_custom_delimiter(spark):
    schema = (
        "id int, ts string, price decimal(5,2), weight double, sold boolean, since date"
    )
    lines = [
        "1;a;-1.25;1e3;true;2024-02-29",
        "1;a;1000;;;",
        "1;a;;NaN;;",
        "1;a;;;yes;",
        "1;a;;;;2023-02-29",
    ]
    lines_df = create_df(spark, [(VALID_PATH, text) for text in lines], LINES_SCHEMA)
    accepted_df, rejected_df = to_landing(
        lines_df, ExtractFormat(ITEM, schema, "shop", "job", ";"), "run"
    )
    assert [row[:6] for row in accepted_df.collect()] == [
        (1, "a", Decimal("-1.25"), 1000.0, True, date(2024, 2, 29))
    ]
    assert to_multiset(rejected_df.select("reason")) == {("bad_value",): 4}


def test_lines_round_trip_through_files(spark, tmp_path):
    paths = [
        VALID_PATH,
        "",
        "../_up ~%7E+/\N{SNOWMAN}",
        f"item/{LONG_ENVIRONMENT}/20240104T000000_1.txt",
    ]
    rows = [
        (path, text)
        for path in paths
        for text in ("", " a|b ", "a", "a", "a\nb", "id|ts\r\nname")
    ]
    lines_df = create_df(
        spark, [*rows, ("alone", "\N{BYTE ORDER MARK}1|2|")], LINES_SCHEMA
    )
    write_lines(lines_df, str(tmp_path / "out"), EXTRACT_FORMAT)
    assert to_multiset(
        read_extracts(spark, str(tmp_path / "out"), EXTRACT_FORMAT)
    ) == to_multiset(lines_df)


@pytest.mark.parametrize("streaming", [False, True], ids=["batch", "stream"])
def test_plain_ticket_files_are_landed_without_data_loss(
    warehouse, small_tables, tmp_path, streaming
):
    archived_lines = (
        parquet.read_table(f"{small_tables}/ticket_files.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    lines = [(line["file_path"], line["line_text"]) for line in archived_lines]
    lines += [
        (f"ticket/{env}/20240406T041500_1.txt", "1|2|||||||")
        for env in ("_test", ".old", LONG_ENVIRONMENT)
    ]
    root = tmp_path / "in [box]"
    for path in dict(lines):
        drop(
            root,
            path,
            "\N{BYTE ORDER MARK}"
            + "".join(f"{text}\n" for file_path, text in lines if file_path == path),
        )
    if streaming:
        stream_extract_files(
            str(root),
            warehouse,
            TICKET_EXTRACT_FORMAT,
            "run",
            str(tmp_path / "checkpoint"),
        ).catch_up()
    else:
        land_extract_files(warehouse, TICKET_EXTRACT_FORMAT, str(root), "run-00000000")
    landed_df = warehouse.read(TICKET.landing_table)
    rejected_df = warehouse.read(rejected_lines_table(TICKET))
    assert landed_df.count() + rejected_df.count() == sum(
        not text.startswith("ticket_key|") for _, text in lines
    )
    assert to_multiset(landed_df) == to_multiset(
        to_landing(
            create_df(warehouse.spark, lines, LINES_SCHEMA),
            TICKET_EXTRACT_FORMAT,
            "run-00000000",
        )[0]
    )
    assert {("_test",), (".old",), (LONG_ENVIRONMENT,)} < set(
        to_multiset(landed_df.select(c.ENVIRONMENT))
    )


def test_file_with_mismatched_line_endings_is_not_dropped_as_header(
    warehouse, tmp_path
):
    drop(tmp_path, VALID_PATH, "id|ts|name\r1|1|a\r2|1|b")
    land_extract_files(
        warehouse, replace(EXTRACT_FORMAT, line_end="\n"), str(tmp_path), "run"
    )
    assert to_multiset(
        warehouse.read(rejected_lines_table(ITEM)).select("line_text")
    ) == {("1|1|a\r2|1|b",): 1}


def test_multi_character_line_separator_works_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    extract_format = replace(EXTRACT_FORMAT, line_end="\x1e\n")
    session.conf.set("spark.sql.files.maxPartitionBytes", 7)
    lines = [
        f"{i}{suffix}" for i in range(12) for suffix in ("", "\n", "\x1e", "\r\nmore")
    ] + [""] * 5
    lines_df = create_df(
        session, [(VALID_PATH, text) for text in lines], LINES_SCHEMA
    ).coalesce(1)
    write_lines(lines_df, str(tmp_path / "out"), extract_format)
    assert to_multiset(
        read_extracts(session, str(tmp_path / "out"), extract_format)
    ) == to_multiset(lines_df)


def test_stream_lands_lines_exactly_once_with_old_files_and_replayed_batches(
    warehouse, tmp_path
):
    root = tmp_path / "in"
    checkpoint = tmp_path / "checkpoint"
    drop(root, VALID_PATH, "1|1|a\nbad\n")
    stream_extract_files(
        str(root), warehouse, EXTRACT_FORMAT, "night", str(checkpoint)
    ).catch_up()
    remove_last_commit(checkpoint)
    drop(root, "item/east/20240105T000000_1.txt", "2|1|b\n")
    os.utime(root / "item/east/20240105T000000_1.txt", (86400, 86400))
    stream_extract_files(
        str(root), warehouse, EXTRACT_FORMAT, "night", str(checkpoint)
    ).catch_up()
    landed_df = warehouse.read("item_incr").select("id", c.EXTRACT_RUN)
    assert to_multiset(landed_df) == {
        (1, "night-00000000"): 1,
        (2, "night-00000001"): 1,
    }
    assert warehouse.read(rejected_lines_table(ITEM)).count() == 1
