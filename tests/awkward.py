"""Small synthetic source tables in which nearly every row contains an edge case.

A third of the rows share one order line key, keys collide when concatenated, and numbers include
NaN and infinity. The feed has duplicates, out-of-order events and row indexes below the report's.
"""

import random
from datetime import date, timedelta

from starloom.models.dimensions import DIMENSIONS
from starloom.models.marketplace import DIMENSION_SOURCE_TABLES
from tests.samples import (
    CSV_HEADER,
    DELIVERED,
    csv_line,
    market_line,
    notice,
    sale,
    states,
)

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(1999, 12, 31),
    date(2024, 2, 29),
    date(2024, 1, 3),
]
EDGE_CASE_VALUES = {
    "order_date": EDGE_CASE_DATES * 3
    + [date(2024, 12, 20) + timedelta(days=n) for n in range(0, 60, 2)],
    "status": [
        *["Shipped", "Pending", DELIVERED, "Cancelled"] * 3,
        *[
            "CANCELLED",
            "Cancelled ",
            " Shipped",
            "Shipping",
            "pending - waiting",
            "",
            None,
        ],
        *[
            "Shipped - Damaged",
            "Shipped - Returning to Seller",
            "Shipped - Rejected by Buyer ",
        ],
    ],
    "fulfilment": ["Platform", "SELLER", "seller-web", None],
    "sales_channel": ["Webshop", "webshop", "Outlet ", "", None],
    "ship_service_level": ["Standard", "EXPEDITED", "Same Day", None],
    "style": ["A", "B", "C", "b", "M-A", "", "\U0001d49c", "～", None],
    "sku": ["A", "A-M", "a", "B", "C", "D", "", "\U0001d49c", "～", None],
    "category": ["Tunic", "TUNIC", "Écharpe", "Shirt ", None],
    "size": ["M", "m", "3XL", "Free", "XL ", None],
    "asin": [*[None] * 40, "A", "", *(f"L{n}" for n in range(2))],
    "courier_status": ["Shipped", "Unknown", "CANCELLED", None, None],
    "qty": [1, 1, 1, 2, 7, 0, -3, 10**9, None],
    "currency": ["INR", "INR", "INR", "inr", "USD", "", None],
    "amount": [
        *[100.0, 100.0, 120.5, 0.1] * 9,
        25.0,
        400.0,
        -99.9,
        0.0,
        1e21,
        NAN,
        INFINITY,
        None,
    ],
    "ship_city": [
        *[
            "Alder",
            "ALDER",
            "Aldér",
            "Alde",
            "Lader",
            "Alder ",
            "Birch",
            "Unknown",
            "",
            "a",
            None,
        ],
        *["नाखु", "नाख", 'Plot 4, near the "old" gate, ' * 3 + "Birch"],
        'Plot 5, near the "old" gate, ' + 'Plot 4, near the "old" gate, ' * 2 + "Birch",
    ],
    "ship_state": [
        "RJ",
        "rj/NO",
        "NO",
        "North",
        "nórth",
        "Sotuh",
        "XX",
        "/",
        "",
        "pv",
        "ab",
        None,
    ],
    "ship_postal_code": [
        110001.0,
        110001.0,
        220002.0,
        12345678.0,
        5.5,
        -1.0,
        NAN,
        INFINITY,
        None,
    ],
    "ship_country": ["IN", "IN", "IN", "in", "ZZ", None],
    "promotion_ids": ["A", "A,B", " A , A,,b ", ",", "", "unknown", "A\t,B", None],
    "b2b": [True, False, False, None],
    "fulfilled_by": ["Own Van", "own van", "unknown", None],
    "unnamed_22": ["False", None],
}
ORDER_IDS = [None, "", "O1 ", "O1-A", *(f"O{n}" for n in range(45))]

# Intentionally malformed CSV export lines.
MALFORMED_LINES = [
    "",
    " ",
    "1,2,3",
    csv_line(sale(1)) + ",",
    csv_line(sale(1)).replace("Alder", '"Alder'),
    csv_line(sale(1)).replace("Alder", 'Al"der'),
    *(
        csv_line(sale(1) | {"row_index": text})
        for text in (None, "1.0", " 1", str(2**63))
    ),
    *(
        csv_line(sale(1, order_date=text))
        for text in ("02-30-25", "2025-01-01", "1-1-25")
    ),
    *(csv_line(sale(1, qty=text, b2b="yes")) for text in ("+1", "one", "1")),
    *(csv_line(sale(1, amount=text)) for text in ("1e3", "NaN", "1,5", ".", "-")),
    csv_line(sale(1, ship_postal_code="110 001")),
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def sample_values(order_ids: list) -> dict:
        values = {
            name: rng.choice(choices) for name, choices in EDGE_CASE_VALUES.items()
        }
        if rng.random() < 1 / 3:
            return values | {"order_id": None, "sku": None}
        if values["ship_postal_code"] == 110001.0 and rng.random() < 0.7:
            values["ship_state"] = "North"
        return values | {"order_id": rng.choice(order_ids)}

    report = [sale(100 + 2 * n, **sample_values(ORDER_IDS)) for n in range(600)]
    report.append(sale(2000, order_id="O1", sku="A-lone", asin=None))
    report.append(sale(2001, order_id="O1-A", sku="lone"))
    feed_order_ids = [*ORDER_IDS[:7], "N1", "N2"]
    batches = [1, 2, 3, 5]
    feed = [
        notice(
            row_index,
            rng.randrange(0, 650, 3),
            rng.choice(batches),
            **sample_values(feed_order_ids),
        )
        for row_index in [*range(20), *range(3000, 3400)]
    ]
    feed += rng.sample(feed, 40)
    rng.shuffle(report)

    csv_lines = [csv_line(row) for row in report[:200]]
    conflicting_line = csv_line(report[0] | {"amount": 1.0, "unnamed_22": "other"})
    lines_by_file = {
        "first.csv": [CSV_HEADER, *csv_lines[:150], *MALFORMED_LINES],
        "2025/sécond part+1%.csv": [
            CSV_HEADER,
            *csv_lines[140:],
            conflicting_line,
            MALFORMED_LINES[2],
        ],
        "only header.csv": [CSV_HEADER],
        "_damaged.csv": [CSV_HEADER, "1,2", "1,2"],
    }
    lines = [(name, text) for name, texts in lines_by_file.items() for text in texts]
    mapping_lines = [
        "state_code,state_name",
        'NO,"north, ""new"""',
        "",
        "RJ,",
        "RJ,raj",
        "XX",
        "A,b,c",
    ]
    mapping_lines += [
        ",none",
        "UNKNOWN,not given ",
        "state_code,state_name",
        'PV,"open',
        "AB,ab",
    ]
    return {
        "sale_report": report,
        "report_feed": feed,
        "report_csv": [
            {"line_id": 3 * n, "file_name": name, "line_text": text}
            for n, (name, text) in enumerate(lines)
        ],
        "state_mapping": states(
            ("RJ", "Rajvaran"),
            ("RJ", "rajvaran"),
            ("NO", "north"),
            ("NO", "north"),
            ("XX", None),
            ("XX", "south "),
            ("pv", "b"),
            (None, "nowhere"),
            ("", "blank"),
        )[::-1],
        "state_mapping_csv": [
            {"line_no": 5 * n, "line_text": text}
            for n, text in enumerate(mapping_lines)
        ][::-1],
        "quality_rules": _make_rule_rows(),
        **_make_marketplace_tables(),
    }


def _make_marketplace_tables() -> dict[str, list[dict]]:
    """Build skewed marketplace lines and their dimension source tables.

    A third of the lines share one product. Each dimension table has a row for each of the
    first 120 lines, without deduplication.
    """
    rng = random.Random(11)
    choices = EDGE_CASE_VALUES | {
        "order_status": ["shipped", "pending", "cancelled", None],
        "courier_status": ["shipped", "unknown", None],
        "is_cancelled": [False, False, True, None],
    }
    bestseller = {"sku": "A-M", "style": "A", "size": "M"}
    lines = [
        market_line(n, **{name: rng.choice(values) for name, values in choices.items()})
        | (bestseller if n % 3 == 0 else {})
        for n in range(450)
    ]
    dimension_tables = {
        DIMENSION_SOURCE_TABLES[dim.name]: [
            line | {dim.key: 90 - n} for n, line in enumerate(lines[:120])
        ]
        for dim in DIMENSIONS
    }
    return {"market_lines": lines, **dimension_tables}


def _make_rule_rows() -> list[dict]:
    rule_specs = [
        ("not_null", "order_id", {}),
        ("not_null", "order_id", {}),
        ("not_null", "b2b", {"scope_column": "order_date"}),
        ("unique", "row_index", {}),
        ("unique", "amount", {"scope_column": "asin"}),
        ("unique", "order_date", {}),
        ("accepted_values", "currency", {"accepted": ["INR", None, "it's"]}),
        ("accepted_values", "size", {"accepted": []}),
        *(
            ("expression", column, {"comparison": operator, "bound": 1.0})
            for column, operator in zip(
                ["qty", "amount"] * 3, ["<", "<=", ">", ">=", "=", "<>"]
            )
        ),
        ("expression", "amount", {"comparison": "<", "bound": INFINITY}),
        ("not_null", "ORDER_ID", {}),
        ("not_null", "sku", {"scope_column": ""}),
        ("Unique", "sku", {}),
        ("accepted_values", "qty", {"accepted": ["1"]}),
        ("accepted_values", "size", {}),
        ("expression", "order_date", {"comparison": ">", "bound": 0.0}),
        ("expression", "qty", {"comparison": "!=", "bound": 0.0}),
        ("expression", "qty", {"comparison": ">"}),
    ]
    return [
        {"rule_id": 100 - n, "test_name": test_name, "target_column": column, **options}
        for n, (test_name, column, options) in enumerate(rule_specs)
    ]
