"""Edge-case rows to add to the source tables. All rows, including the malformed lines, are synthetic test data."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import at, csv_header, to_feed_row, record, make_trip
from tripmill.feeds import ALL_FEEDS, FOR_HIRE, GREEN

TRIPS = [
    {**dict.fromkeys(make_trip()), "file_year": 2021, "file_month": 3},
    {**dict.fromkeys(make_trip()), "file_year": 2021, "file_month": 12},
    make_trip("2021-03-14 02:30:00", 45, file_month=3),
    make_trip("2021-03-14 01:50:00", 20, file_month=3),
    make_trip("2021-11-07 01:30:00", 60, file_month=11),
    make_trip("2020-12-31 23:59:59"),
    make_trip("2021-01-31 23:59:59", 50_000, file_month=3),
    make_trip("1969-12-31 23:59:59"),
    make_trip("1899-12-30 00:00:00"),
    make_trip("9021-01-05 10:00:00"),
    make_trip("2088-02-29 12:00:00"),
    make_trip(minutes=0),
    make_trip(minutes=-5),
    make_trip(dropoff_datetime=None),
    make_trip(pulocationid=None),
    make_trip(dolocationid=None),
    make_trip(pulocationid=-7, dolocationid=2**40),
    make_trip(passenger_count=0, total_amount=None),
    make_trip(passenger_count=-1, trip_distance=-0.0),
    make_trip(passenger_count=None, tip_amount=None),
    make_trip(total_amount=-10.0),
    make_trip(total_amount=-10.0, vendorid=None),
    make_trip(total_amount=11.5, ehail_fee=1.5),
    make_trip(fare_amount=987654321.01, total_amount=987654321.99),
    make_trip(store_and_fwd_flag=" n", dispatching_base_num=" q7 "),
    make_trip(store_and_fwd_flag="", dispatching_base_num="Q7\n"),
    *[make_trip()] * 3,
    make_trip(file_month=2),
    make_trip("2019-12-05 10:00:00", file_year=2019, file_month=12),
]

FILES = {
    (1, "yellow", 2021, 12, "2022-01-05"): [
        csv_header(),
        record(),
        record(),
        record(total_amount=".70"),
    ],
    (3, "yellow", 2021, 12, "2022-01-06"): [
        csv_header(),
        record(passenger_count="1.00"),
    ],
    (4, "yellow", 2021, 12, "2022-01-06"): [
        f"note,{csv_header().upper()},vendorid",
        f"x,{record(passenger_count='0.0')},second",
        "   ",
        f'"q,{record(pickup="2021-03-14 02:30:00", store_and_fwd_flag=" é ")},',
        "",
        "," * 19,
    ],
    (5, "yellow", 2021, 9, "2022-01-05"): [
        csv_header(),
        csv_header(),
        "\t",
        record()[:30],
        record() + "," + record(),
        record(pickup_datetime="2021-02-29 10:00:00", total_amount="1e3"),
        record(dropoff_datetime="2021-01-05 24:00:00"),
        record(passenger_count=" 1"),
        record(pulocationid="１"),
        record(congestion_surcharge="2.5\N{LINE SEPARATOR}"),
        record(fare_amount="1."),
    ],
    (6, "green", 2021, 11, "2022-01-05"): ["", record(GREEN), record(GREEN)],
    (7, "green", 2021, 12, "2022-01-05"): [
        "lpep_dropoff_datetime,lpep_pickup_datetime",
        ",2020-02-29 00:00:00",
    ],
    (8, "green", 2019, 12, "2020-01-05"): [
        csv_header(GREEN).replace("pickup", "pic\N{KELVIN SIGN}up"),
        record(GREEN),
    ],
    (9, "fhvhv", 2021, 7, "2022-01-05"): [
        csv_header(FOR_HIRE),
        "",
        record(FOR_HIRE),
        record(FOR_HIRE, sr_flag="y"),
    ],
    (10, "fhvhv", 2021, 8, "2022-01-05"): [csv_header(FOR_HIRE), " "],
}


def _line_id(file_id: int, line_index: int) -> int:
    return (file_id - 5) * 10**8 + line_index * 10_007


def _make_fetch_attempt(
    attempt_id: int,
    call_id: int,
    timestamp: str,
    status: int | None,
    blocks: list | None = None,
) -> tuple:
    return attempt_id, call_id, "odd", at(timestamp), status, 3, blocks, None


ROWS = {
    **{
        feed.table: [tuple(to_feed_row(feed, row).values()) for row in TRIPS]
        for feed in ALL_FEEDS
    },
    "taxi_zones": [
        (-7, "", ' "quoted", \\ and\nbroken ', "N/A"),
        (5000, "\\", "two\r\nlines\rmore", " "),
        (5001, '""', "#hash", "null"),
        (5002, None, None, None),
    ],
    "source_files": [
        (
            file_id,
            service,
            year,
            month,
            at(day),
            f"odd/{service}/{year}/{month}",
            lines[0],
        )
        for (file_id, service, year, month, day), lines in FILES.items()
    ],
    "csv_lines": [
        (77, 404, record()),
        *(
            (_line_id(file_id, line_index), file_id, line)
            for (file_id, *_), lines in FILES.items()
            for line_index, line in enumerate(lines[1:])
        ),
    ],
    "chunk_commits": [
        (1, 5, _line_id(5, 1), _line_id(5, 3), 3, at("2022-01-06")),
        (2, 5, _line_id(5, 3), _line_id(5, 3), None, at("2022-01-06")),
        (3, 5, _line_id(5, 9), _line_id(5, 5), 0, at("2022-01-06")),
        (4, 5, _line_id(5, 9), _line_id(5, 5), 4, at("2022-01-06")),
        (5, 5, _line_id(5, 6), _line_id(5, 7), 2, None),
        (6, 4, -(2**63), 2**63 - 1, 3, at("2022-01-06")),
        (7, 404, 0, 100, 1, at("2022-01-06")),
    ],
    "load_ledger": [
        (1, "odd/yellow/2021/12", at("2022-02-27"), at("2022-02-28 00:00:00"), "ok"),
        (2, "odd/yellow/2021/12", at("2022-02-28"), at("2022-03-01 00:00:01"), "ok"),
        (3, "odd/green/2021/12", at("2022-02-28"), at("2022-03-01 00:00:00"), "ok"),
        (4, "odd/fhvhv/2021/8", at("2022-02-28"), at("2022-02-28 12:00:00"), "OK"),
    ],
    "backfill_requests": [
        (1, at("2022-01-01"), None, 2021, [12, 12, None, 1]),
        (2, at("2022-01-01"), "fhvhv", 2021, [8, 7, 8]),
        (3, at("2022-01-01"), "../yellow", 2021, None),
        (4, at("2022-01-01"), "green", -1, [1]),
        (5, at("2022-01-01"), "green", None, [1]),
        (6, at("2022-01-01"), "green", 2021, []),
    ],
    "fetch_log": [
        _make_fetch_attempt(2, 1, "2021-03-13 02:30:00", 200, []),
        _make_fetch_attempt(1, 1, "2021-03-13 02:30:00", 200, [1, None]),
        _make_fetch_attempt(1, 1, "2021-03-13 02:30:00", 200, [1, None]),
        _make_fetch_attempt(3, 2, "2021-03-14 02:29:59", 200, [2**31 - 1] * 3),
        _make_fetch_attempt(2**62 + 1, 3, "2021-03-14 02:30:00", 200, [5, -2]),
        _make_fetch_attempt(5, 4, "2021-03-15 01:00:00", 200),
        *(
            _make_fetch_attempt(10 + i, 5, "2021-04-01 00:00:00", None)
            for i in range(4)
        ),
        _make_fetch_attempt(20, 5, "2021-04-01 00:00:00", 200),
    ],
    "lake_objects": [
        (path, size, at("2022-01-01"))
        for path, size in [
            ("odd/pq/a/2021/01/pq/b/2021/02/x.parquet", 5),
            ("odd/pq/a/2021/01/_SUCCESS", 0),
            ("odd/pq/a/2021/01/_temporary", 0),
            ("odd\n😀/pq/a/2021/99/x\n.parquet", 0),
            ("odd/pq/A/2021/01/x.parquet", 5),
            ("pq/a/2021/01/x.parquet", 5),
            ("/pq/a/2021/01/", 0),
        ]
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    for name, rows in ROWS.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(source_table.schema.names, row, strict=True)) for row in rows],
            source_table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, source_table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
