"""Test the models on hand-written input rows and expected results."""

from hashlib import md5

from starloom.functions.keys import NULL_PLACEHOLDER
from starloom.models.dimensions import DIMENSIONS, build_dimensions, dim_product
from starloom.models.facts import fact_sales, resolve_fact_keys
from starloom.models.lines import int_sales, read_lines_with_states
from starloom.models.staging import stg_sales
from tests.comparing import assert_same_rows
from tests.samples import sale, states


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_staging_renames_columns_and_preserves_values(spark, data):
    row = sale(1, status=" SHIPPED", qty=-2, unnamed_22="False")
    stg_sales(spark, data(sale_report=[row]))

    staged_df = spark.table("stg_sales")
    assert {"index", "date", "quantity", "promotion_id"} < set(staged_df.columns)
    assert_same_rows(staged_df, [list(row.values())[:-1]])


def test_null_values_are_filled_with_defaults(spark, data):
    int_sales(spark, data(sale_report=[{"row_index": 1}]))

    line = spark.table("int_sales").first().asDict()
    unknown_cols = "order_status ship_city ship_state ship_country promotion_id fulfilled_by".split()
    assert {name: value for name, value in line.items() if value is not None} == {
        **dict.fromkeys(unknown_cols, "unknown"),
        **dict.fromkeys(["quantity", "amount", "order_value"], 0),
        "row_id": 1,
        "currency": "INR",
        "is_cancelled": False,
    }


def test_cleans_negative_values_and_fills_courier_status_of_cancelled_lines(
    spark, data
):
    report = [
        sale(1, qty=3, amount=-20.5, courier_status=None),
        sale(2, qty=-1, status="CANCELLED", courier_status=None),
        sale(3, status="Cancelled", courier_status="Unshipped"),
    ]
    lines_df = int_sales(spark, data(sale_report=report))
    assert_same_rows(
        lines_df.select(
            "quantity", "amount", "order_value", "courier_status", "is_cancelled"
        ),
        [
            (3, 20.5, 61.5, None, False),
            (0, 100.0, 0.0, "cancelled", True),
            (1, 100.0, 100.0, "unshipped", True),
        ],
    )


def test_deduplication_keeps_lowest_row_index(spark, data):
    keys = [(9, "A", "x"), (4, "A", "x"), (5, "A ", "x"), (6, "A", "X")]
    keys += [(8, None, None), (7, None, None)]
    report = [
        sale(row_index, order_id=order_id, sku=sku) for row_index, order_id, sku in keys
    ]
    lines_df = int_sales(spark, data(sale_report=report))
    assert_same_rows(lines_df.select("row_id"), [(4,), (5,), (6,), (7,)])


def test_state_codes_resolve_to_first_mapping_entry(spark, data):
    mapping = states(
        ("RJ", "Raj"), ("RJ", "other"), ("XX", None), ("XX", "late"), ("lo", "lower")
    )
    expected = {
        "rj": "Raj",
        "Rj/XX": "Raj",
        "RJ ": "rj ",
        "XX": "xx",
        "lo": "lo",
        "/RJ": "",
    }
    report = [
        sale(i, order_id=code, ship_state=code) for i, code in enumerate(expected)
    ]
    lines_df = int_sales(spark, data(sale_report=report, state_mapping=mapping[::-1]))
    assert_same_rows(lines_df.select("order_id", "ship_state"), expected.items())


def test_dimension_attributes_come_from_first_line_even_if_null(spark, data):
    report = [
        sale(2, asin="L2", category="Shirt"),
        sale(1, asin=None, category="TUNIC"),
    ]
    assert_same_rows(
        dim_product(spark, data(sale_report=report)),
        [(key("T1-M-T1-M"), "T1-M", "T1", None, "tunic", "M")],
    )


def test_fact_foreign_keys_require_complete_natural_keys(spark, data):
    nulls = {
        "order_date": None,
        "size": None,
        "ship_postal_code": None,
        "fulfilment": None,
    }
    fact_df = fact_sales(
        spark, data(sale_report=[sale(1), sale(2, courier_status=None, **nulls)])
    )

    raw_keys = [
        "2025-03-03",
        "T1-M-T1-M",
        "alder-north-110001.0",
        "webshop-platform-standard",
    ]
    assert_same_rows(
        fact_df.select(fact_df.columns[:6]),
        [
            (key("O1-T1-M"), *map(key, raw_keys), key("shipped-shipped-false")),
            (
                key("O2-T1-M"),
                None,
                None,
                None,
                None,
                key(f"shipped-{NULL_PLACEHOLDER}-false"),
            ),
        ],
    )


def test_null_and_unknown_courier_statuses_match_in_status_join(spark, data):
    report = [
        sale(1, courier_status=None),
        sale(2, courier_status="Unknown"),
        sale(3, courier_status=None, status="Pending"),
        sale(4, courier_status="Unknown", status="Pending", order_id="O3"),
    ]
    fact_df = fact_sales(spark, data(sale_report=report))
    assert_same_rows(
        fact_df.groupBy("order_id").count(), [("O1", 2), ("O2", 2), ("O3", 1)]
    )


def test_fact_keeps_line_with_missing_dimension_member(spark, data):
    dimensions = build_dimensions(
        read_lines_with_states(spark, data(sale_report=[sale(1)]))
    )
    new_lines_df = read_lines_with_states(spark, data(sale_report=[sale(2, sku="new")]))

    (row,) = resolve_fact_keys(new_lines_df, dimensions).collect()

    assert [dim.key for dim in DIMENSIONS if row[dim.key] is None] == ["product_sk"]
