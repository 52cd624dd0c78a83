"""Tests for entity resolution of product codes and free-text locations."""

import pytest

from starloom import jobs
from starloom.matching import cities, products
from starloom.models.dimensions import LOCATION
from starloom.operators.components import connected_components
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    get_expected_rows,
)
from tests.samples import sale


def make_sales_for_locations(locations: list[tuple]) -> list[dict]:
    """Build one order for each (city, postal code) pair."""
    indexed_locations = enumerate(locations)
    return [
        sale(i, ship_city=city, ship_postal_code=code)
        for i, (city, code) in indexed_locations
    ]


def test_skus_are_grouped_transitively_by_shared_asin(spark, data):
    listings = [
        ("c", "L1"),
        ("b", "L1"),
        ("b", "L2"),
        ("a", "L2"),
        ("L1", None),
        ("d", None),
    ]
    report = [sale(i, sku=sku, asin=asin) for i, (sku, asin) in enumerate(listings)]
    assert_same_rows(
        jobs.product_identity_groups(spark, data(sale_report=report)),
        [
            *((sku, "a", 3, 2, 4) for sku in "abc"),
            ("L1", "L1", 1, 0, 1),
            ("d", "d", 1, 0, 1),
        ],
    )


def test_spellings_match_only_within_postal_code_but_cluster_transitively(spark, data):
    locations = [
        ("Alder", 1),
        ("ALDER", 1),
        ("Aldr", 1),
        ("Aldr", 2),
        ("Aldra", 2),
        ("Alde", 3),
    ]
    assert_same_rows(
        jobs.city_spelling_clusters(
            spark, data(sale_report=make_sales_for_locations(locations))
        ).drop("line_count"),
        [
            ("alder", "alder", 3),
            ("aldr", "alder", 3),
            ("aldra", "alder", 3),
            ("alde", "alde", 1),
        ],
    )


def test_free_text_is_matched_to_canonical_city(spark, data):
    # Synthetic locations and addresses, some deliberately misspelled.
    marapolis_code = 110001.0
    selwyn_code = 220002.0
    new_code = 110999.0
    expected = {
        ("marapolis", marapolis_code): ("marapolis", "name"),
        ("port selwyn", selwyn_code): ("port selwyn", "name"),
        ("márapolis ", marapolis_code): ("marapolis", "name"),
        ("flat 3, mill road, marapolis 110001", marapolis_code): (
            "marapolis",
            "address",
        ),
        ("port selwyn road, marapolis", marapolis_code): ("marapolis", "address"),
        ("mraapolys", marapolis_code): ("marapolis", "spelling"),
        ("port selwin", new_code): ("port selwyn", "spelling"),
        ("मारापोलिस", marapolis_code): ("marapolis", "script"),
        ("मारापोलिस", None): ("marapolis", "script"),
        ("unknown", selwyn_code): ("port selwyn", "postal_code"),
        ("marapolin", new_code): (None, "unmatched"),
        ("quite elsewhere", marapolis_code): (None, "unmatched"),
    }
    report = make_sales_for_locations(
        [
            *expected,
            *[("Marapolis", marapolis_code)] * 6,
            *[("Port Selwyn", selwyn_code)] * 40,
        ]
    )

    result_rows = jobs.match_free_text_places(spark, data(sale_report=report)).collect()

    matches = {
        (r.ship_city, r.ship_postal_code): (r.matched_city, r.method)
        for r in result_rows
    }
    assert matches == expected
    marapolis_rows = [
        row
        for row in result_rows
        if row.matched_city and row.ship_postal_code == marapolis_code
    ]
    assert len({row.matched_location_sk for row in marapolis_rows}) == 1


def test_city_names_with_many_words_or_digits_are_matched(spark, data):
    long_name = "sahibzada ajit singh nagar"
    name_with_digits = "north 24 parganas"
    # Synthetic addresses and one deliberate misspelling.
    expected = {
        (long_name, 1.0): (long_name, "name", 0),
        (name_with_digits, 2.0): (name_with_digits, "name", 0),
        (f"plot 5, {long_name}", 3.0): (long_name, "address", 0),
        (f"ward 7, {name_with_digits} 700001", 4.0): (name_with_digits, "address", 0),
        ("north 24 pargnas", 2.0): (name_with_digits, "spelling", 1),
    }
    report = make_sales_for_locations(
        [*expected, *[(long_name.title(), 1.0), (name_with_digits.title(), 2.0)] * 50]
    )
    result_df = jobs.match_free_text_places(spark, data(sale_report=report))
    matches_df = result_df.select(
        "ship_city", "ship_postal_code", "matched_city", "method", "typos"
    )
    assert_same_rows(
        matches_df, [(*location, *match) for location, match in expected.items()]
    )


@pytest.mark.parametrize(
    ("module", "name"),
    [(products, "product_identity_groups"), (cities, "city_spelling_clusters")],
)
def test_partitioned_graph_yields_same_components(
    spark, small_data, monkeypatch, module, name
):
    def find_components_in_four_partitions(edges_df):
        return connected_components(edges_df, edges_df.count() // 4 + 1)

    monkeypatch.setattr(
        module, "connected_components", find_components_in_four_partitions
    )
    assert_matches_definition(getattr(jobs, name)(spark, small_data), name, small_data)


def test_typo_in_single_large_order_does_not_become_canonical_city(spark, data):
    bulk_order_lines = [
        sale(i, order_id="bulk", sku=f"S{i}", ship_city="Marrapolis")
        for i in range(9, 30)
    ]
    report = [
        *make_sales_for_locations([("Marapolis", 110001.0)] * 3),
        *bulk_order_lines,
    ]
    result_df = jobs.match_free_text_places(spark, data(sale_report=report))
    assert_same_rows(result_df.select("matched_city"), [("marapolis",)] * 2)


def test_every_location_is_matched_once_or_keeps_its_own_key(spark, awkward_data):
    results = jobs.match_free_text_places(spark, awkward_data).toPandas()
    unmatched = results[results.method == "unmatched"]
    locations = get_expected_rows(LOCATION.name, awkward_data)
    assert sorted(results.location_sk) == sorted(locations.location_sk)
    assert (unmatched.matched_location_sk == unmatched.location_sk).all()
