"""Bulk CSV load: matching files, header skipping, quoting, and consistent rejects.

The lines below are made up for the test.
"""

from __future__ import annotations

from burnline.schemas import FOOD_BALANCE
from burnline.sources import csv_chunks

HEADER = "Area Code,Area Code (M49),Area,Item Code,Item Code (FBS),Item,Element Code,Element,Year Code,Year,Unit,Value,Flag,Note"
GOOD = [
    "1,'004,Alpha,2901,'S2901,Grand Total,664,Food supply (kcal/capita/day),2020,2020,kcal/cap/d,2800.0,A,",
    '2,\'008,"Beta, Northern",2501,\'S2501,Population,511,"Total population, both sexes",2020,2020,1000 No,12.5,E,',
    '"3","\'010","The ""Free"" Gamma","2901","\'S2901","Grand Total","664","Food","2020","2020","kcal","","X",""',
    "4,'012,Ösel Ünion,2901,'S2901,Grand Total,664,Food,2021,2021,kcal,3100,,a long note",
]
BAD = [
    "5,'014,Delta,2901,'S2901,Grand Total,664,Food,2021,2021,kcal,n.a.,A,",
    "A6,'016,Eps,2901,'S2901,Grand Total,664,Food,2021,2021,kcal,1.0,A,",
    "7,'018,Zeta,2901",
    "8,'020,Eta,2901,'S2901,Grand Total,664,Food,2021,2021,kcal,1.0,A,,extra,1",
    "9,'022,Theta,2901,'S2901,Grand Total,664,Food,2021,2021,kcal,1,2O4,A,",
]


def lines(spark):
    rows = []
    for name, body in [
        ("fbs_chunk_000000.csv", [HEADER, *GOOD[:2], *BAD[:3]]),
        ("fbs_chunk_000001.csv", [HEADER, *GOOD[2:], *BAD[3:]]),
        ("other_000.csv", [HEADER, *GOOD]),
        ("fbs_chunk_000_readme.txt", [HEADER, "free text"]),
    ]:
        rows += [(name, i + 1, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_accepts_and_rejects(spark):
    rows = csv_chunks.supply_csv_rows(lines(spark))
    assert rows.schema == FOOD_BALANCE
    got = {r.area_code: r for r in rows.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[2].area == "Beta, Northern"
    assert got[3].area == 'The "Free" Gamma' and got[3].value is None and got[3].note is None
    assert got[4].area == "Ösel Ünion" and got[4].flag is None and got[4].note == "a long note"
    assert got[1].area_code_m49 == "'004"
    rejects = {(r.file_name, r.line_no) for r in csv_chunks.supply_csv_rejects(lines(spark)).collect()}
    assert rejects == {
        ("fbs_chunk_000000.csv", 4), ("fbs_chunk_000000.csv", 5), ("fbs_chunk_000000.csv", 6),
        ("fbs_chunk_000001.csv", 4), ("fbs_chunk_000001.csv", 5),
    }


def test_acceptance_does_not_depend_on_columns_read(spark):
    rows = csv_chunks.supply_csv_rows(lines(spark))
    assert rows.select("area").count() == rows.count() == len(rows.collect()) == 4


def test_landed_files_round_trip(spark, scratch_dir):
    folder = scratch_dir / "landed"
    folder.mkdir()
    for row in lines(spark).select("file_name").distinct().collect():
        name = row.file_name
        body = [r.line for r in lines(spark).where(f"file_name = '{name}'").orderBy("line_no").collect()]
        (folder / name).write_text("\n".join(body) + "\n", encoding="utf-8")
    landed = csv_chunks.read_landed_lines(spark, str(folder))
    assert {r.file_name for r in landed.collect()} == {"fbs_chunk_000000.csv", "fbs_chunk_000001.csv"}
    a = sorted(tuple(r) for r in csv_chunks.supply_csv_rows(landed).collect())
    b = sorted(tuple(r) for r in csv_chunks.supply_csv_rows(lines(spark)).collect())
    assert a == b
