"""Evaluate data quality rules in bulk, with one scan per model and a single shared shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
)
from pyspark.sql.types import DoubleType

from starloom.functions.values import sum_where
from starloom.operators.frames import create_literal_df, union_all
from starloom.operators.lookup import lookup
from starloom.quality.rules import Relationship, Rule, Unique
from starloom.storage.scratch import materialize

Models = Mapping[str, DataFrame]


def count_suspect_values(
    spark: SparkSession, models: Models, rules: Sequence[Rule]
) -> DataFrame:
    """Count rows per rule_no and suspect value, setting has_parent if the parent model has it.

    rule_no is the rule's index in `rules`. Parent and child rows share one aggregation, which
    avoids a join per relationship. Rows are partially aggregated before the shuffle, so heavily
    skewed values add no extra cost.
    """
    schema = "rule_no int, value string, is_parent boolean"
    value_dfs = [create_literal_df(spark, [], schema)]
    for name, df in models.items():
        suspect_cols = {
            i: _suspect_value(df, rule)
            for i, rule in enumerate(rules)
            if rule.model == name
        }
        parent_cols = {
            i: _cast_to_string(df, rule.parent_column)
            for i, rule in enumerate(rules)
            if isinstance(rule, Relationship) and rule.parent == name
        }
        if suspect_cols or parent_cols:
            values = posexplode(array(*suspect_cols.values(), *parent_cols.values()))
            exploded_df = df.select(values.alias("place", "value")).where(
                "value IS NOT NULL"
            )
            rule_no = f"array({', '.join(map(str, [*suspect_cols, *parent_cols]))})[place] AS rule_no"
            value_dfs.append(
                exploded_df.selectExpr(
                    rule_no, "value", f"place >= {len(suspect_cols)} AS is_parent"
                )
            )
    return (
        union_all(value_dfs)
        .groupBy("rule_no", "value")
        .agg(
            count_if(~col("is_parent")).alias("row_count"),
            bool_or("is_parent").alias("has_parent"),
        )
    )


def count_failures(
    spark: SparkSession, models: Models, rules: Sequence[Rule]
) -> DataFrame:
    """Return the rule_no, model, column_name, test_name and failure count for each rule."""
    required_models = {rule.model for rule in rules}
    required_models |= {rule.parent for rule in rules if isinstance(rule, Relationship)}
    if missing := required_models - set(models):
        raise ValueError(
            f"cannot test models that are not built: {', '.join(sorted(missing))}"
        )

    metrics = {
        "rows": F.sum("row_count"),
        "values": count("*"),
        "repeated_values": count_if(col("row_count") > 1),
        "orphaned_rows": sum_where(~col("has_parent"), "row_count"),
    }
    metrics_map = map_from_arrays(lit(list(metrics)), array(*metrics.values()))
    metrics_df = (
        count_suspect_values(spark, models, rules)
        .groupBy("rule_no")
        .agg(metrics_map.alias("tallies"))
    )
    rules_df = create_literal_df(
        spark,
        [
            (i, rule.model, rule.column, rule.name, rule.tally)
            for i, rule in enumerate(rules)
        ],
        "rule_no int, model string, column_name string, test_name string, tally string",
    )
    failures = expr("coalesce(tallies[tally], 0)")
    results_df = rules_df.join(metrics_df, "rule_no", "left").withColumn(
        "failures", failures
    )
    return results_df.drop("tally", "tallies")


def run_rules(spark: SparkSession, models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its target, failure count and whether it passed."""
    results_df = count_failures(spark, models, rules)
    return results_df.drop("rule_no").withColumn("passed", col("failures") == 0)


def failing_rows(
    models: Models,
    rules: Mapping[str | int, Rule],
    output_cols: Sequence[str],
    label_type: str = "string",
) -> DataFrame:
    """Return `output_cols` for each failing row, with the violated rules' labels in `broken`.

    `rules` maps labels to rules and must contain at least one rule, all for the same model.
    Every row with a duplicated value violates Unique.
    """
    (model,) = {rule.model for rule in rules.values()}
    df = models[model]
    distinct_rules = list(dict.fromkeys(rules.values()))
    flag_names = {rule: f"_rule_{i}" for i, rule in enumerate(distinct_rules)}
    cross_row_rules = [
        rule for rule in distinct_rules if isinstance(rule, (Unique, Relationship))
    ]
    rule_cols = {
        flag_names[rule]: (
            _suspect_value(df, rule) if rule in cross_row_rules else rule.is_suspect()
        )
        for rule in distinct_rules
    }
    flagged_df = candidates_df = df.withColumns(rule_cols).select(
        *output_cols, *rule_cols
    )

    if cross_row_rules:
        unique_rule_indices = [
            i for i, rule in enumerate(cross_row_rules) if isinstance(rule, Unique)
        ]
        is_duplicate = when(
            col("rule_no").isin(unique_rule_indices), col("row_count") > 1
        )
        counts_df = count_suspect_values(df.sparkSession, models, cross_row_rules)
        invalid_values_df = materialize(
            counts_df.where(is_duplicate.otherwise(~col("has_parent"))), "values"
        )
        for i, rule in enumerate(cross_row_rules):
            name = flag_names[rule]
            lookup_df = invalid_values_df.where(f"rule_no = {i}").selectExpr(
                f"value AS {name}", "true AS _bad"
            )
            flagged_df = lookup(
                flagged_df,
                lookup_df,
                [name],
                spread=output_cols,
                sized_by=candidates_df,
            )
            flagged_df = flagged_df.drop(name).withColumnRenamed("_bad", name)

    labels = [
        when(col(flag_names[rule]), lit([label])).otherwise(array())
        for label, rule in rules.items()
    ]
    violations = concat(*labels).cast(f"array<{label_type}>").alias("broken")
    return flagged_df.where(" OR ".join(rule_cols)).select(*output_cols, violations)


def _suspect_value(df: DataFrame, rule: Rule) -> Column:
    """Return the grouping value for rows that may violate the rule, and null otherwise."""
    group_value = lit("") if rule.tally == "rows" else _cast_to_string(df, rule.column)
    return when(rule.is_suspect(), group_value)


def _cast_to_string(df: DataFrame, column: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    add_zero = " + 0" if df.schema[column].dataType == DoubleType() else ""
    return expr(f"string(`{column}`{add_zero})")
