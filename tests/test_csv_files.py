"""CSV exports: columns by header, quoted text over several lines and splits, rejected records.

All records are made up for the tests.
"""

import csv
import datetime as dt
import io
import random
from decimal import Decimal as D
from pathlib import Path

import pytest

from almoner.schema import SPECS
from almoner.sources.csv_files import load_csv, read_records

HEADER = "project_id,budget,end_date,start_date,description,name,staff_id,ngo_id"


def write(folder: str, name: str, text: str) -> str:
    path = Path(folder) / name
    path.write_bytes(text.encode())
    return str(path)


def test_columns_follow_the_header_and_values_stay(spark, scratch):
    path = write(scratch, "projects.csv", HEADER + ',note\r\n'
                 '7,1000.50,,2024-01-01 10:00:00.000001," two\nlines, ""quoted""\r\n  ", Wells ,1,2,x\r\n'
                 '\n8,,,,"","\\",3,4,"a\n\nb"\n')
    df = load_csv(spark, "projects", path)
    assert df.drop("error_code", "record").schema == SPECS["projects"].struct()
    assert sorted(tuple(r) for r in df.collect()) == [
        (7, 2, 1, " Wells ", ' two\nlines, "quoted"\r\n  ', dt.datetime(2024, 1, 1, 10, 0, 0, 1), None, D("1000.50"), None, None),
        (8, 4, 3, "\\", None, None, None, None, None, None)]


def test_rejected_records_have_the_first_reason_and_their_text(spark, scratch):
    records = {"1,5,,,d,Wells,1": "FIELD_COUNT", "2,5,,,d,Wells,1,1,1": "FIELD_COUNT", "3,5,,2024-02-30,d,,1,1": "TYPE", "4,x,,,d,W,1,1": "TYPE",
               f"5,5,,,d,{'é' * 101},,1": "LENGTH", "6,5,,,d,,1,1": "NOT_NULL", "7,5,,,d,W,1,": "NOT_NULL", ",5,,,d,W,1,1": "NOT_NULL",
               f"8,5,,,d,{'é' * 100},1,1": None}
    df = load_csv(spark, "projects", write(scratch, "projects.csv", "\n".join([HEADER, *records])))
    got = df.collect()
    assert {r["record"]: r["error_code"] for r in got if r["error_code"]} == {k: v for k, v in records.items() if v}
    assert [r["project_id"] for r in got if not r["error_code"]] == [8]
    assert {r["project_id"] for r in got if r["error_code"] == "FIELD_COUNT"} == {1, 2}


@pytest.mark.parametrize("split", [7, 50, 333])
def test_records_are_whole_wherever_a_file_is_split(spark, scratch, split):
    rand = random.Random(split)
    parts = ['"', ",", "\n", "\r\n", " ", "x", "é", "text", "\n\n\n", '"\n"']
    rows = [[str(i), "".join(rand.choices(parts, k=rand.choice([0, 3, 9, 60])))] for i in range(200)]
    want = []
    for number in range(3):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL)
        for row in rows[number::3]:
            start = out.tell()
            writer.writerow(row)
            want.append(out.getvalue()[start:-1])
        write(scratch, f"part{number}.csv", f"id,text\n{out.getvalue()}")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        df = read_records(spark, scratch, "id,text")
        got = [r["record"] for r in df.collect()]
        assert spark.read.text(scratch).rdd.getNumPartitions() > 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(got) == sorted(want)


def test_header_problems_are_errors(spark, scratch):
    with pytest.raises(ValueError, match="no column .*ngo_id"):
        load_csv(spark, "ngo", write(scratch, "ngo.csv", "name\nx\n"))
    assert load_csv(spark, "ngo", write(scratch, "empty.csv", "")).count() == 0
