"""Standing tables and the runs that keep several of them in step."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from burnline.operators.upsert import read_daily_table, upsert_daily_table, write_daily_table
from burnline.plans import activity, jobs, operations, supply
from burnline.schemas import DAILY_ACTIVITY
from burnline.sources import csv_chunks
from burnline.sources.standing import (
    change_rows,
    current_version,
    read_standing,
    replace_table,
    superseded_files,
    working_copy,
)

ONE = "id bigint"


def rows(df, digits: int = 6) -> Counter:
    """Rows with rounded fractions, as sums of the same figures may differ in the last digit."""
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_open_results_outlive_replacements(spark, scratch_dir):
    path = str(scratch_dir / "t")
    replace_table(spark.range(10), path)
    opened = read_standing(spark, path, spark.range(0).schema)
    replace_table(spark.range(3), path)
    assert (opened.count(), read_standing(spark, path, opened.schema).count()) == (10, 3)
    replace_table(read_standing(spark, path, opened.schema).where("id > 0"), path)  # from its own rows
    assert read_standing(spark, path, opened.schema).count() == 2
    assert len(superseded_files(spark, path)) > 0
    replace_table(spark.range(0), path)
    assert read_standing(spark, path, opened.schema).count() == 0


def test_a_write_that_stops_before_its_version_changes_nothing(spark, scratch_dir, monkeypatch):
    path = str(scratch_dir / "t")
    replace_table(spark.range(10), path)
    monkeypatch.setattr("burnline.sources.standing._publish", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        replace_table(spark.range(3), path)
    assert read_standing(spark, path, spark.range(0).schema).count() == 10


def test_the_second_of_two_writers_fails(spark, scratch_dir):
    path, schema = str(scratch_dir / "t"), spark.range(0).schema
    replace_table(spark.range(10), path)

    def meanwhile(held):
        replace_table(spark.range(4), path)
        return held

    with pytest.raises(RuntimeError, match="another writer"):
        change_rows(spark, path, schema, spark.range(1), ["id"], meanwhile)
    assert read_standing(spark, path, schema).count() == 4


def test_working_copies_are_removed(spark):
    with working_copy(spark.range(5), "copy") as copy:
        files = copy.inputFiles()
        assert copy.count() == 5
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(files[0])


def day_rows(spark, days, calories):
    made = spark.range(40).crossJoin(spark.createDataFrame([(d,) for d in days], "activity_date date"))
    return made.select(
        F.col("id").alias("user_id"), "activity_date", F.lit("band").alias("source_family"),
        F.lit(calories).alias("calories_burned_kcal"), F.lit(1).cast("long").alias("steps"), F.lit(1.0).alias("distance_meters"),
        F.lit(1).cast("long").alias("active_zone_minutes"), F.lit("2025-03-01").cast("timestamp_ntz").alias("ingested_at"),
    )


def test_an_upsert_leaves_files_without_its_keys(spark, scratch_dir):
    path = str(scratch_dir / "daily")
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=n) for n in range(59)]
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(advisory, "2k")  # many files, as a large table has them
    try:
        write_daily_table(day_rows(spark, days, 2000.0), path)
        before = current_version(spark, path).files
        batch = day_rows(spark, days[-3:], 2500.0)
        assert upsert_daily_table(spark, path, batch, F.col("_b_ingested_at")) == 120
    finally:
        spark.conf.unset(advisory)
    after = current_version(spark, path).files
    held = {f for f in before if read_standing(spark, path, DAILY_ACTIVITY, [f]).where(F.col("activity_date") >= days[-3]).count()}
    assert set(before) - set(after) == held and len(before) > len(held) > 0
    table = read_daily_table(spark, path)
    assert table.count() == 59 * 40 and table.where("calories_burned_kcal = 2500").count() == 120


def test_large_files_are_numbered_across_their_parts(spark, scratch_dir):
    # Lines made up for the test; one in seven is bad.
    good = "{0},'004,Älpha,2901,'S,I,664,E,2020,2020,kcal,1.5,A,{1}"
    for name, n, end in (("fbs_chunk_1.csv", 900, "\n"), ("fbs_chunk_2.csv", 300, "\r\n")):
        lines = ["header", *(good.format("x" if i % 7 == 0 else i, "n" * (i % 50)) for i in range(n))]
        (scratch_dir / name).write_bytes(end.join(lines).encode() + end.encode() * (n % 2))

    def load(part: str) -> tuple[Counter, Counter]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        try:
            table, rejects = f"{scratch_dir}/table-{part}", f"{scratch_dir}/rejects-{part}"
            csv_chunks.load_landed_supply(spark, str(scratch_dir / "*.csv"), table, rejects)
            lines = csv_chunks.read_landed_lines(spark, str(scratch_dir / "*.csv"))
            assert rows(csv_chunks.supply_csv_rows(lines)) == rows(read_standing(spark, table, csv_chunks.FOOD_BALANCE))
            schema = "file_name string, line_no bigint, line string"
            return rows(read_standing(spark, table, csv_chunks.FOOD_BALANCE)), rows(read_standing(spark, rejects, schema))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    whole, parts = load("128m"), load("3k")
    assert whole == parts
    assert {(f, n) for f, n, _ in parts[1]} == {(f"fbs_chunk_{k}.csv", i + 2) for k, m in ((1, 900), (2, 300)) for i in range(0, m, 7)}


def test_exclusions_keep_their_codes_and_texts(spark, scratch_dir):
    (scratch_dir / "e.csv").write_text('area_code,area_name,reason\n404,"A ""B"", C",x\n5000, Ü ,"two\nlines"\n', encoding="utf-8")
    got = [tuple(r) for r in csv_chunks.read_exclusions(spark, str(scratch_dir / "e.csv")).collect()]
    assert got == [(404, 'A "B", C', "x"), (5000, " Ü ", "two\nlines")]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_a_morning_leaves_the_fact_as_a_full_build_would(spark, data_dir, scratch_dir, sf):
    base, daily, fact = str(data_dir / sf), str(scratch_dir / "daily"), str(scratch_dir / "fact")
    run = lambda: operations.scheduled_morning_run(spark, base, min_count=1, table_path=daily, fact_path=fact)
    first = run()
    cy = jobs.country_years(spark, base)
    built = activity.personal_vs_world(read_daily_table(spark, daily), cy, supply.world_baseline(cy, 1))
    assert rows(first) == rows(built)
    assert rows(read_daily_table(spark, daily)) == rows(jobs.lookback_refresh(spark, base))
    assert rows(run()) == rows(built)


def test_a_new_baseline_builds_the_fact_anew(spark, scratch_dir):
    daily = day_rows(spark, [dt.date(2025, 1, 1), dt.date(2025, 2, 1)], 2000.0)
    year = lambda y, kcal: spark.createDataFrame(
        [("1", "A", y, kcal, 10.0)], "area_code string, country_name string, year int, kcal_per_capita_per_day double, population double"
    )
    path = str(scratch_dir / "fact")
    old = year(2020, 1500.0)
    operations.write_daily_fact(activity.personal_vs_world(daily, old, supply.world_baseline(old, 1)), path)
    new = year(2021, 2500.0)
    operations.refresh_daily_fact(spark, path, daily, new, daily.where("false"), min_count=1)
    built = activity.personal_vs_world(daily, new, supply.world_baseline(new, 1))
    assert rows(read_standing(spark, path, built.schema)) == rows(built)


def test_release_changes(spark):
    schema = "area_code bigint, item_code bigint, element_code bigint, year bigint, value double"
    old = [(1, 1, 1, 2000, 5.0), (1, 1, 1, 2000, 7.0), (2, 1, 1, 2000, None), (3, 1, 1, 2000, 1.0), (4, 1, 1, 2000, 2.0), (None, 1, 1, 1, 1.0)]
    new = [(1, 1, 1, 2000, 7.0), (2, 1, 1, 2000, None), (2, 1, 1, 2000, 3.0), (4, 1, 1, 2000, 1.5), (5, 1, 1, 2000, None)]
    got = supply.changed_figures(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.area_code, r.change, r.old_value, r.new_value, r.difference) for r in got} == {
        (2, "revised", None, 3.0, None), (3, "removed", 1.0, None, None), (4, "revised", 2.0, 1.5, -0.5), (5, "added", None, None, None),
    }


def test_taking_in_a_release_twice_reports_nothing(spark, data_dir, scratch_dir):
    base, path = str(data_dir / "odd"), str(scratch_dir / "supply")
    assert operations.supply_release_update(spark, base, table_path=path).count() > 0
    assert operations.supply_release_update(spark, base, table_path=path).count() == 0


def test_area_turnover_stays_within_its_error(spark):
    named = lambda lo, hi: supply.area_sketch(spark.range(lo, hi).select(F.concat(F.lit("area "), "id").alias("area")))
    got = supply.area_turnover(named(0, 60_000), named(20_000, 100_000)).first()
    for estimate, exact in zip(got, (60_000, 80_000, 40_000, 20_000), strict=True):
        assert abs(estimate - exact) <= 5_000
    nobody = supply.area_sketch(spark.createDataFrame([], "area string"))
    assert tuple(supply.area_turnover(nobody, named(0, 5)).first()) == (0, 5, 5, 0)
    assert tuple(supply.area_turnover(named(0, 5), nobody).first()) == (5, 0, 0, 5)


def test_profiles_equal_direct_counts(spark, data_dir):
    profile = operations.relation_profile(spark, str(data_dir / "odd"), min_count=1).collect()
    assert len(profile) == 53
    tables = {name: spark.table(name).toPandas() for name in operations.VIEWS.values()}
    for r in profile:
        column = tables[r.relation_name].iloc[:, r.position - 1]
        assert column.name == r.column_name
        assert (r.row_count, r.null_count, r.distinct_count) == (len(column), column.isna().sum(), column.nunique())


def test_sql_functions_take_the_parameters_of_a_build(spark, data_dir, scratch_dir):
    base = str(data_dir / "odd")
    operations.relation_profile(spark, base)
    for min_count, factor in ((1, 1.1), (3, 2.0), (10_000, 1.25)):
        built = jobs.personal_vs_world(spark, base, min_count=min_count, factor=factor, table_path=str(scratch_dir / f"fact{min_count}"))
        asked = spark.sql(f"SELECT * FROM personal_vs_world(min_count => {min_count}, factor => {factor}D)")
        assert asked.columns == built.columns
        assert rows(asked) == rows(built) and bool(rows(built)) == (min_count < 10_000)
    assert rows(spark.sql("SELECT * FROM world_baseline()")) == rows(spark.table("world_baseline"))


def test_coverage_report_equals_one_baseline_at_a_time(spark, data_dir):
    base = str(data_dir / "sf0.01")
    counts = [1, 25, 10_000]
    got = {r.min_count: tuple(r)[1:] for r in operations.coverage_sensitivity(spark, base, counts + counts).collect()}
    assert sorted(got) == counts
    burned = [r[0] for r in spark.table("stage_activity").select("calories_burned_kcal").collect() if r[0] is not None]
    for n in counts:
        year, mean = supply.world_baseline(spark.table("country_year_supply"), n).first() or (None, None)
        above = None if year is None else sum(c > mean for c in burned)
        assert got[n] == (year, pytest.approx(mean) if year else None, len(burned), above)
