"""Raw feed readers on small files written by the test, including odd rows."""

from __future__ import annotations

import os

from paddock import session
from paddock.plans import ingest
from paddock.sources import readers


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def folder(spark, label):
    return session.run_folder(spark, label).replace("file:", "")


def test_csv_with_header_keeps_text_and_nulls_bad_numbers(spark):
    # Made-up circuits: a quoted comma, a doubled quote, non-ASCII text and
    # text in an integer column.
    path = write(
        f"{folder(spark, 'csv')}/circuits.csv",
        "circuit_id,circuit_ref,circuit_name,location,country,lat,lng,alt,url\n"
        '1,alpha,"Alpha Ring, North", Kap Ügan ,Fennland,1.5,2.5,10,http://x\n'
        '2,beta,"Beta ""B"" Park",Val,Umbria,3.0,4.0,high,http://y\n',
    )
    rows = readers.read_raw_feed(spark, path, "circuits").orderBy("circuit_id").collect()
    assert rows[0]["circuit_name"] == "Alpha Ring, North"
    assert rows[0]["location"] == " Kap Ügan "
    assert rows[1]["circuit_name"] == 'Beta "B" Park'
    assert rows[1]["alt"] is None
    out = ingest.circuits(readers.read_raw_feed(spark, path, "circuits")).orderBy("circuit_id").collect()
    assert out[0]["circuit_location"] == " Kap Ügan " and "url" not in out[0].asDict()


def test_untyped_csv_reads_header_as_row(spark):
    path = write(f"{folder(spark, 'untyped')}/races.csv", "race_id,season\n1,2020\n2,\n")
    rows = readers.scan_csv_untyped(spark, path).collect()
    assert [tuple(r) for r in rows] == [("race_id", "season"), ("1", "2020"), ("2", None)]


def test_headerless_csv_folder_binds_by_position(spark):
    root = folder(spark, "laps")
    write(f"{root}/lap_times/part1.csv", "1,7,1,3,1:30.100,90100,2026-03-01\n")
    write(f"{root}/lap_times/part2.csv", "1,7,2,\\N,1:31.000,\\N,2026-03-01\n")
    rows = readers.read_raw_feed(spark, f"{root}/lap_times", "lap_times").orderBy("lap").collect()
    assert [(r["lap"], r["position"], r["milliseconds"]) for r in rows] == [(1, 3, "90100"), (2, None, "\\N")]


def test_json_lines_missing_extra_and_broken(spark):
    # Made-up results lines: one normal, one missing fields with an extra
    # field, one broken line.
    path = write(
        f"{folder(spark, 'json')}/results.json",
        '{"result_id": 1, "race_id": 1, "driver_id": 2, "points": 4.5, "file_date": "2026-03-01"}\n'
        '{"result_id": 2, "race_id": 1, "unexpected": true, "file_date": "2026-03-01"}\n'
        '{"result_id": 3, "race_id": \n',
    )
    rows = readers.read_raw_feed(spark, path, "results").collect()
    assert len(rows) == 3
    by_id = {r["result_id"]: r for r in rows}
    assert by_id[1]["points"] == 4.5
    assert by_id[2]["driver_id"] is None
    broken = [r for r in rows if r["result_id"] not in (1, 2)]
    assert len(broken) == 1 and all(v is None for v in broken[0].asDict().values())


def test_nested_json_and_name_flattening(spark):
    # Made-up drivers, one with a null surname.
    path = write(
        f"{folder(spark, 'drivers')}/drivers.json",
        '{"driver_id": 1, "name": {"forename": "Ana ", "surname": "Lo"}, "dob": "1990-01-02", "file_date": "2026-03-01"}\n'
        '{"driver_id": 2, "name": {"forename": "Bo", "surname": null}, "file_date": "2026-03-01"}\n',
    )
    out = {r["driver_id"]: r for r in ingest.drivers(readers.read_raw_feed(spark, path, "drivers")).collect()}
    assert out[1]["driver_name"] == "Ana  Lo"
    assert out[2]["driver_name"] is None
    assert str(out[1]["dob"]) == "1990-01-02"


def test_multiline_json_folder_and_dated_batch(spark):
    root = folder(spark, "multi")
    write(
        f"{root}/2026-04-05/qualifying/a.json",
        '[\n{"qualify_id": 1, "race_id": 9,\n "q1": "1:30.100"},\n{"qualify_id": 2, "race_id": 9, "q1": ""}\n]\n',
    )
    write(f"{root}/2026-04-05/qualifying/b.json", '{\n"qualify_id": 3,\n"race_id": 9\n}\n')
    rows = readers.scan_dated_batch(spark, root, "2026-04-05", "qualifying").orderBy("qualify_id").collect()
    assert [r["qualify_id"] for r in rows] == [1, 2, 3]
    assert {r["file_date"] for r in rows} == {"2026-04-05"}
