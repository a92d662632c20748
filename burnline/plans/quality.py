"""The declared data tests of the model, and the suite that runs them all.

Every test returns its violations; an empty result passes. ``model_test_suite`` runs the
twenty-five declared tests over the staged, intermediate and fact relations and reports one row
per test with its number of failing rows. At the multi-user grain the uniqueness tests on the
activity date are tested per (user_id, activity_date).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline import params
from burnline.operators.checks import duplicate_keys, null_violations, unaccepted_values
from burnline.operators.relational import one_row

ACCEPTED_ITEM_CODES = [str(params.SUPPLY_ITEM), str(params.POPULATION_ITEM)]
ACCEPTED_ELEMENT_CODES = [str(params.SUPPLY_ELEMENT), str(params.POPULATION_ELEMENT)]
STAGED_REPORT = ["area_code", "area_name", "item_code", "element_code", "year", "value"]


def check_supply_not_null(staged: DataFrame) -> DataFrame:
    """Staged supply rows lacking an area code, area name, element code or year."""
    return null_violations(staged, ["area_code", "area_name", "element_code", "year"], STAGED_REPORT)


def check_supply_accepted_codes(staged: DataFrame) -> DataFrame:
    """Staged item and element codes outside the accepted lists (NULL passes)."""
    return unaccepted_values(
        staged, {"item_code": ACCEPTED_ITEM_CODES, "element_code": ACCEPTED_ELEMENT_CODES}
    )


def check_activity_key_unique(daily: DataFrame) -> DataFrame:
    """User days stored more than once, by repeated rows or two device families."""
    dated = daily.where(F.col("activity_date").isNotNull())
    return duplicate_keys(dated, ["user_id", "activity_date"])


def check_country_year_unique(country_year: DataFrame) -> DataFrame:
    """(area_code, year) pairs held by more than one country-year row."""
    return duplicate_keys(country_year, ["area_code", "year"])


def check_supply_fact_unique(supply_fact: DataFrame) -> DataFrame:
    """(country_name, year) pairs held by more than one row of the world supply fact."""
    return duplicate_keys(supply_fact, ["country_name", "year"])


def check_class_accepted(fact: DataFrame) -> DataFrame:
    """Sustainability class values outside the four labels, with their row counts."""
    bad = unaccepted_values(fact, {"world_sustainability_class": params.CLASS_LABELS})
    return bad.select("value", "row_count")


def check_match_not_null(matches: DataFrame) -> DataFrame:
    """Matches lacking a date or a matched year."""
    return matches.where(F.col("activity_date").isNull() | F.col("closest_year").isNull()).select(
        "user_id", "activity_date", "closest_country_name", "closest_year"
    )


def check_range_exceeds(fact: DataFrame, supply_fact: DataFrame) -> DataFrame:
    """Users whose range of positive daily calories does not exceed the national supply range.

    The world range is a global aggregate attached as a scalar; users without positive calories,
    or an empty world side, have a NULL range and never fail.
    """
    k = F.col("kcal_per_capita_per_day")
    world = supply_fact.where(k.isNotNull()).agg((F.max(k) - F.min(k)).alias("world_range_kcal"))
    world_range = one_row(world, "world_range_kcal")["world_range_kcal"]
    c = F.col("calories_burned_kcal")
    personal = fact.where(c > 0).groupBy("user_id").agg((F.max(c) - F.min(c)).alias("personal_range_kcal"))
    return personal.select(
        "user_id", "personal_range_kcal", world_range.alias("world_range_kcal")
    ).where(F.col("personal_range_kcal") <= F.col("world_range_kcal"))


# The declared tests: (relation, kind, columns, accepted values). Names follow the pattern
# ``<kind>_<relation>_<columns joined by _>``.
DECLARED_TESTS: list[tuple[str, str, tuple[str, ...], tuple[str, ...]]] = [
    ("staged_supply", "not_null", ("area_code",), ()),
    ("staged_supply", "not_null", ("area_name",), ()),
    ("staged_supply", "not_null", ("element_code",), ()),
    ("staged_supply", "not_null", ("year",), ()),
    ("staged_supply", "accepted_values", ("item_code",), tuple(ACCEPTED_ITEM_CODES)),
    ("staged_supply", "accepted_values", ("element_code",), tuple(ACCEPTED_ELEMENT_CODES)),
    ("staged_activity", "not_null", ("activity_date",), ()),
    ("staged_activity", "not_null", ("source_family",), ()),
    ("staged_activity", "unique", ("user_id", "activity_date"), ()),
    ("country_year", "not_null", ("area_code",), ()),
    ("country_year", "not_null", ("country_name",), ()),
    ("country_year", "not_null", ("year",), ()),
    ("country_year", "unique_combination", ("area_code", "year"), ()),
    ("nearest_match", "not_null", ("activity_date",), ()),
    ("nearest_match", "not_null", ("closest_year",), ()),
    ("nearest_match", "unique", ("user_id", "activity_date"), ()),
    ("baseline", "not_null", ("baseline_year",), ()),
    ("baseline", "not_null", ("world_avg_kcal_per_capita_per_day",), ()),
    ("supply_fact", "not_null", ("country_name",), ()),
    ("supply_fact", "not_null", ("year",), ()),
    ("supply_fact", "unique_combination", ("country_name", "year"), ()),
    ("daily_fact", "not_null", ("activity_date",), ()),
    ("daily_fact", "unique", ("user_id", "activity_date"), ()),
    ("daily_fact", "accepted_values", ("world_sustainability_class",), tuple(params.CLASS_LABELS)),
    ("daily_fact", "range_exceeds", ("calories_burned_kcal", "kcal_per_capita_per_day"), ()),
]


def declared_test_name(relation: str, kind: str, columns: tuple[str, ...]) -> str:
    return f"{kind}_{relation}_{'_'.join(columns)}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _row_sql(relation: str, kind: str, columns: tuple[str, ...], failures_sql: str) -> str:
    """One result row as a SQL struct; the whole row is one expression parsed by Spark."""
    return (
        f"named_struct('test_name', {_sql_text(declared_test_name(relation, kind, columns))}, "
        f"'relation', {_sql_text(relation)}, 'test_kind', {_sql_text(kind)}, "
        f"'columns', {_sql_text(','.join(columns))}, 'failures', CAST({failures_sql} AS BIGINT))"
    )


def _row_tests(df: DataFrame, relation: str, tests: list[tuple[str, tuple[str, ...], tuple[str, ...]]]) -> DataFrame:
    """All not-NULL and accepted-values tests of one relation in a single aggregate pass.

    A not-NULL test fails once per NULL row; an accepted-values test fails once per distinct
    value outside its list (NULL passes), as its violations are grouped by value.
    """
    rows = []
    for kind, columns, accepted in tests:
        col = f"`{columns[0]}`"
        if kind == "not_null":
            failures = f"count_if({col} IS NULL)"
        else:
            value = f"CAST({col} AS STRING)"
            listed = ", ".join(_sql_text(v) for v in accepted)
            failures = f"count(DISTINCT CASE WHEN {value} NOT IN ({listed}) THEN {value} END)"
        rows.append(_row_sql(relation, kind, columns, failures))
    return df.agg(F.expr(f"inline(array({', '.join(rows)}))"))


def _count_test(violations: DataFrame, relation: str, kind: str, columns: tuple[str, ...]) -> DataFrame:
    return violations.agg(F.expr(f"inline(array({_row_sql(relation, kind, columns, 'count(1)')}))"))


def model_test_suite(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Run the twenty-five declared tests; one row per test with its failing-row count.

    ``relations`` holds ``staged_supply``, ``staged_activity``, ``country_year``,
    ``nearest_match``, ``baseline``, ``supply_fact`` and ``daily_fact``. Tests that look at rows
    one at a time (not NULL, accepted values) share one aggregate pass per relation; each
    uniqueness test is one grouped count, and the range test compares two aggregates. All of
    them form one query, so a relation read by several tests shares its scans and shuffles.
    """
    return _suite(relations, DECLARED_TESTS)


def daily_fact_tests(daily_fact: DataFrame, supply_fact: DataFrame) -> DataFrame:
    """The declared tests of the daily fact alone, in the form of ``model_test_suite``."""
    tests = [t for t in DECLARED_TESTS if t[0] == "daily_fact"]
    return _suite({"daily_fact": daily_fact, "supply_fact": supply_fact}, tests)


def _suite(r: Mapping[str, DataFrame], tests: list[tuple[str, str, tuple[str, ...], tuple[str, ...]]]) -> DataFrame:
    parts: list[DataFrame] = []
    per_relation: dict[str, list[tuple[str, tuple[str, ...], tuple[str, ...]]]] = {}
    for relation, kind, columns, accepted in tests:
        if kind in ("not_null", "accepted_values"):
            per_relation.setdefault(relation, []).append((kind, columns, accepted))
        elif kind == "range_exceeds":
            violations = check_range_exceeds(r["daily_fact"], r["supply_fact"])
            parts.append(_count_test(violations, relation, kind, columns))
        elif relation == "staged_activity":
            parts.append(_count_test(check_activity_key_unique(r[relation]), relation, kind, columns))
        else:
            parts.append(_count_test(duplicate_keys(r[relation], list(columns)), relation, kind, columns))
    for relation, row_tests in per_relation.items():
        parts.append(_row_tests(r[relation], relation, row_tests))
    suite = parts[0]
    for more in parts[1:]:
        suite = suite.unionByName(more)
    return suite.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def column_profiles(relations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per relation and column: its rows, its NULLs and its exact number of different values.

    Each relation is aggregated once for all its columns; an empty one has zeros.
    """
    parts = []
    for relation, df in relations.items():
        rows = [
            f"named_struct('relation_name', {_sql_text(relation)}, 'column_name', {_sql_text(c)}, 'position', {i}, "
            f"'row_count', count(1), 'null_count', count_if(`{c}` IS NULL), 'distinct_count', count(DISTINCT `{c}`))"
            for i, c in enumerate(df.columns, start=1)
        ]
        parts.append(df.agg(F.expr(f"inline(array({', '.join(rows)}))")))
    profiles = parts[0]
    for more in parts[1:]:
        profiles = profiles.unionByName(more)
    return profiles
