"""Validate the raw report against rules that analysts define in a table."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    posexplode,
    sort_array,
    when,
)

from starloom.operators.frames import create_literal_df, union_all
from starloom.quality.checks import count_failures, failing_rows
from starloom.quality.rules import AcceptedValues, Expression, NotNull, Rule, Unique
from starloom.registry import job
from starloom.sources.export import REPORT_TABLE
from starloom.sources.tables import REPORT_TYPES, read_source
from starloom.storage.warehouse import Warehouse

COMPARISON_OPERATORS = ("<", "<=", ">", ">=", "=", "<>")
NUMERIC_TYPES = ("bigint", "double")
FAILING_ROWS_TABLE = "rule_failing_rows"

# Each rule adds expressions to the query plan, so large rule sets are run in batches.
RULES_PER_PASS = 100

# Rules keyed by rule_id in ascending order. Invalid rules map to None.
Rules = Mapping[int, Rule | None]


def read_rules(
    rules_df: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> Iterator[Rules]:
    """Yield the parsed rules in one or more batches of at most `rules_per_pass`."""
    if rules_per_pass < 1:
        raise ValueError("rules_per_pass must be at least 1")
    remaining_df = rules_df
    while True:
        rows = remaining_df.orderBy("rule_id").take(rules_per_pass + 1)
        yield {row.rule_id: parse_rule(row) for row in rows[:rules_per_pass]}
        if len(rows) <= rules_per_pass:
            return
        remaining_df = rules_df.where(col("rule_id") >= rows[-1].rule_id)


def parse_rule(row: Row, types: Mapping[str, str] = REPORT_TYPES) -> Rule | None:
    """Parse a row into a rule, or None if invalid. SQL uses only validated names and operators."""
    test = row.test_name
    column = row.target_column
    scope = row.scope_column
    if column not in types or (scope is not None and scope not in types):
        return None
    where = None if scope is None else f"`{scope}` IS NOT NULL"
    if test == "not_null":
        return NotNull(REPORT_TABLE, column, where=where)
    if test == "unique":
        return Unique(REPORT_TABLE, column, where=where)
    if (
        test == "accepted_values"
        and types[column] == "string"
        and row.accepted is not None
    ):
        return AcceptedValues(REPORT_TABLE, column, tuple(row.accepted), where=where)
    is_comparable = types[column] in NUMERIC_TYPES and row.bound is not None
    if (
        test == "expression"
        and is_comparable
        and row.comparison in COMPARISON_OPERATORS
    ):
        condition = f"{row.comparison} double('{row.bound!r}')"
        return Expression(REPORT_TABLE, column, condition, where=where)
    return None


def check_report(report: DataFrame, rules: Rules) -> DataFrame:
    """Return checked_rows, failures and status per rule_id. Duplicate rules are evaluated once."""
    spark = report.sparkSession
    rule_indices = {
        rule: i for i, rule in enumerate(dict.fromkeys(filter(None, rules.values())))
    }
    scopes = list(dict.fromkeys([None, *(rule.where for rule in rule_indices)]))
    scope_counts = array(*[expr(f"count_if({scope or 'true'})") for scope in scopes])
    scope_counts_df = report.agg(scope_counts.alias("sizes")).select(
        posexplode("sizes").alias("scope_no", "checked_rows")
    )
    index_rows = [
        (
            (rule_id, rule_indices[rule], scopes.index(rule.where))
            if rule
            else (rule_id, None, None)
        )
        for rule_id, rule in rules.items()
    ]
    failures = col("failures")
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("invalid")
    return (
        create_literal_df(
            spark, index_rows, "rule_id bigint, rule_no int, scope_no int"
        )
        .join(scope_counts_df, "scope_no", "left")
        .join(
            count_failures(spark, {REPORT_TABLE: report}, list(rule_indices)),
            "rule_no",
            "left",
        )
        .select("rule_id", "checked_rows", failures, status.alias("status"))
    )


def find_violations_by_row(
    report: DataFrame, rule_batches: Iterable[Rules]
) -> DataFrame:
    """Return rule_ids and rule_count for each report row that violates a valid rule."""
    batch_dfs = []
    for rules in rule_batches:
        if valid_rules := {rule_id: rule for rule_id, rule in rules.items() if rule}:
            batch_dfs.append(
                failing_rows(
                    {REPORT_TABLE: report}, valid_rules, ["row_index"], "bigint"
                )
            )
    empty_df = create_literal_df(
        report.sparkSession, [], "row_index bigint, broken array<bigint>"
    )
    violations_df = union_all([empty_df, *batch_dfs])
    if len(batch_dfs) > 1:
        merged_rule_ids = sort_array(flatten(collect_list("broken")))
        violations_df = violations_df.groupBy("row_index").agg(
            merged_rule_ids.alias("broken")
        )
    return violations_df.selectExpr(
        "row_index", "broken AS rule_ids", "bigint(size(broken)) AS rule_count"
    )


@job
def run_rule_table(
    spark: SparkSession, data_dir: str, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Run the analysts' rules on the raw report, reporting invalid rules without aborting."""
    report = read_source(spark, data_dir, REPORT_TABLE)
    rule_batches = read_rules(
        read_source(spark, data_dir, "quality_rules"), rules_per_pass
    )
    return union_all(check_report(report, rules) for rules in rule_batches)


@job
def rule_table_failing_rows(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Store each raw row's violations of the analysts' rules, for correction at the source."""
    rule_batches = read_rules(
        read_source(spark, data_dir, "quality_rules"), rules_per_pass
    )
    violations_df = find_violations_by_row(
        read_source(spark, data_dir, REPORT_TABLE), rule_batches
    )
    return (target or Warehouse.scratch(spark)).replace(
        FAILING_ROWS_TABLE, violations_df
    )
