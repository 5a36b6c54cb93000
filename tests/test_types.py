import pytest

from daytally.functions import types
from daytally.operators.exclusions import exclude_activity_types
from daytally.plans.departments import department_daily, exclusion_sets
from daytally.schemas import TYPE_EXCLUSION
from tests.helpers import activities

SETTINGS = [
    ("marketing", "IDLE"),
    ("product", "IDLE,UNKNOWN"),
    ("support", ""),
    ("finance", "IDLE, ADDITIONAL"),
    ("research", None),
    ("growth", "idle,IDLE,"),
    ("compliance", "SPECIAL,,ADDITIONAL"),
    ("ops", ","),
    ("lead", ",ACTIVE"),
    ("pasted", "IDLE,\n"),
]
EXPECTED_SETS = {
    "marketing": ["IDLE"],
    "product": ["IDLE", "UNKNOWN"],
    "support": [""],
    "finance": ["IDLE", " ADDITIONAL"],
    "research": [],
    "growth": ["idle", "IDLE"],
    "compliance": ["SPECIAL", "", "ADDITIONAL"],
    "ops": [],
    "lead": ["", "ACTIVE"],
    "pasted": ["IDLE", "\n"],
}


@pytest.mark.parametrize("department,setting", SETTINGS)
def test_python_split_rule(department, setting):
    assert types.parse_exclusion_setting(setting) == EXPECTED_SETS[department]


def test_column_split_rule_matches(spark):
    df = spark.createDataFrame(SETTINGS, TYPE_EXCLUSION)
    got = {r["department"]: r["items"] for r in df.select("department", types.split_exclusion_setting("excludedActivityTypes").alias("items")).collect()}
    assert got == EXPECTED_SETS


def test_exclusion_sets_are_distinct_pairs(spark):
    df = spark.createDataFrame(SETTINGS + [("dup", "A,A,")], TYPE_EXCLUSION)
    pairs = sorted(tuple(r) for r in exclusion_sets(df).collect())
    assert ("dup", "A") in pairs and pairs.count(("dup", "A")) == 1
    assert not any(d == "research" for d, _ in pairs)


@pytest.mark.parametrize(
    "excluded",
    [[], ["IDLE"], ["UNKNOWN"], ["IDLE", "UNKNOWN"], [""], [" ACTIVE"]],
)
def test_raw_predicate_equals_filled_not_in(spark, excluded):
    values = ["IDLE", "idle", None, "UNKNOWN", "", " ACTIVE", "ACTIVE", "İDLE"]
    df = spark.createDataFrame([(v,) for v in values], "activityType string")
    keep = types.type_is_kept(excluded)
    raw = df if keep is None else df.where(keep)
    expected = [v for v in values if (v if v is not None else "UNKNOWN") not in excluded]
    assert sorted(map(repr, (r[0] for r in raw.collect()))) == sorted(map(repr, expected))


def test_exclude_activity_types_fills_unknown(spark):
    acts = activities(spark, [("e", "u", None, 0, 1), ("e", "u", "IDLE", 0, 1), ("e", "u", "idle", 0, 1)])
    kept = exclude_activity_types(acts, ["IDLE"])
    assert sorted(r["activityType"] for r in kept.collect()) == ["UNKNOWN", "idle"]


def test_department_daily_keeps_each_departments_types(spark):
    daily = spark.createDataFrame(
        [("2024-03-01", "u", "e", t, 1) for t in ["IDLE", "idle", "ACTIVE", " ADDITIONAL", "UNKNOWN", ""]],
        "date string, userId string, environment string, activityType string, runTimeMs long",
    )
    settings = spark.createDataFrame(SETTINGS, TYPE_EXCLUSION)
    rows = department_daily(daily, settings).collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r["department"], set()).add(r["activityType"])
    every = {"IDLE", "idle", "ACTIVE", " ADDITIONAL", "UNKNOWN", ""}
    for dept, items in EXPECTED_SETS.items():
        assert by_dept.get(dept, set()) == every - set(items), dept


def test_documented_types(spark):
    df = spark.createDataFrame([(v,) for v in ["ACTIVE", "Active", None, "UNKNOWN", "ADDITIONAL "]], "t string")
    got = [r[0] for r in df.select(types.is_documented_type("t")).collect()]
    assert got == [True, False, False, False, False]


def test_job_setting_vectors():
    # A two-item setting, and no setting at all (nothing excluded).
    assert set(types.parse_exclusion_setting("walking,running")) == {"walking", "running"}
    assert types.parse_exclusion_setting(None) == []
