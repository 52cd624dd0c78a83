"""Test that each type of data quality rule passes valid rows and counts failures correctly."""

from collections import Counter
from datetime import date, timedelta

import pytest

from starloom.operators.frames import create_literal_df
from starloom.quality import rule_table
from starloom.quality.checks import failing_rows, run_rules
from starloom.quality.declared import DECLARED_RULES
from starloom.quality.freshness import source_freshness
from starloom.quality.quarantine import PASSING_TABLE, quarantine_failing_lines
from starloom.quality.rules import (
    AcceptedValues,
    Expression,
    NotNull,
    Relationship,
    Unique,
)
from starloom.quality.suite import RESULTS_TABLE, run_test_suite
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.samples import sale

RULES = [
    NotNull("child", "value"),
    Unique("child", "value"),
    AcceptedValues("child", "value", (1, 2, None)),
    Expression("child", "value", ">= 0"),
    Expression("child", "value", "< 2", where="id > 6"),
    Relationship("child", "value", "parent", "key"),
]


@pytest.fixture
def models(spark):
    def make_models(*values: int | None) -> dict:
        return {
            "child": create_literal_df(
                spark, enumerate(values), "id int, value bigint"
            ),
            "parent": create_literal_df(
                spark, [(1,), (1,), (2,), (None,), (99,)], "key bigint"
            ),
        }

    return make_models


def test_valid_rows_pass_all_rules(spark, models):
    results_df = run_rules(spark, models(1, 2), RULES)
    assert_same_rows(
        results_df, [("child", "value", rule.name, 0, True) for rule in RULES]
    )


def test_counts_failures_per_rule(spark, models):
    results_df = run_rules(spark, models(None, None, -1, -1, -1, 1, 2, 5), RULES)
    assert dict(results_df.select("test_name", "failures").collect()) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        ">= 0": 3,
        "< 2": 1,
        "relationships": 4,
    }


def test_failing_rows_list_violated_rules(models):
    failed_df = failing_rows(
        models(None, 1, 1, 2, -1), {rule.name: rule for rule in RULES}, ["id"]
    )
    assert dict(failed_df.collect()) == {
        0: ["not_null"],
        1: ["unique"],
        2: ["unique"],
        4: ["accepted_values", ">= 0", "relationships"],
    }


def test_rule_referencing_missing_model_raises(spark, models):
    with pytest.raises(ValueError, match="parent"):
        run_rules(spark, {"child": models(1)["child"]}, RULES)


def test_83_distinct_rules_are_declared():
    assert len(set(DECLARED_RULES)) == 83
    counts = Counter(type(rule) for rule in DECLARED_RULES)
    assert counts == {
        NotNull: 55,
        Unique: 6,
        AcceptedValues: 8,
        Relationship: 5,
        Expression: 9,
    }


def test_suite_passes_on_clean_report_and_stores_all_results(spark, data, warehouse):
    summary_df = run_test_suite(spark, data(sale_report=[sale(1), sale(2)]), warehouse)
    assert_same_rows(summary_df.select("passed", "suite_passed"), [(True, True)] * 9)
    assert warehouse.read(RESULTS_TABLE).count() == 83


def test_freshness_warns_after_7_days_and_fails_after_30(spark, data):
    report = [sale(1, order_date=date(2025, 3, 1)), sale(2, order_date=None)]
    as_of_dates = [date(2025, 3, 1) + timedelta(days=age) for age in (-1, 7, 8, 30, 31)]
    assert_same_rows(
        source_freshness(spark, data(sale_report=report), as_of_dates).select(
            "age_days", "status"
        ),
        [(-1, "pass"), (7, "pass"), (8, "warn"), (30, "warn"), (31, "error")],
    )


def test_every_line_is_either_passed_or_quarantined(spark, data, warehouse):
    report = [sale(1), sale(2, currency=None), sale(3, currency="USD", size=None)]
    quarantined_df = quarantine_failing_lines(
        spark, data(sale_report=report), warehouse
    )
    assert_same_rows(quarantined_df, [(3, "O3", "T1-M", "size,currency")])
    assert_same_rows(
        warehouse.read(PASSING_TABLE), [row.values() for row in report[:2]]
    )


def test_rule_table_rejects_sql_injection(spark, data):
    # Crafted rules that would alter the query if they were interpolated into the SQL.
    base_rule = {
        "test_name": "expression",
        "target_column": "qty",
        "comparison": ">=",
        "bound": 0.0,
    }
    rules = [
        {**base_rule, "rule_id": 1, "comparison": ">= 0 OR 1 ="},
        {**base_rule, "rule_id": 2, "target_column": "qty` + `qty"},
        {**base_rule, "rule_id": 3},
    ]
    results_df = rule_table.run_rule_table(
        spark, data(sale_report=[sale(1)], quality_rules=rules)
    )
    expected = [(1, "invalid"), (2, "invalid"), (3, "pass")]
    assert_same_rows(results_df.select("rule_id", "status"), expected)


@pytest.mark.parametrize(
    "job", [rule_table.run_rule_table, rule_table.rule_table_failing_rows]
)
def test_batching_rules_does_not_change_results(spark, awkward_data, job):
    assert_matches_definition(
        job(spark, awkward_data, rules_per_pass=6), job.__name__, awkward_data
    )
