"""Data quality rules that the warehouse must pass."""

from starloom.functions.status import ORDER_STATUSES
from starloom.models.dimensions import (
    CHANNEL,
    DATE,
    DIMENSIONS,
    LOCATION,
    ORDER_STATUS,
    PRODUCT,
)
from starloom.models.facts import FACT, FACT_COLUMNS
from starloom.quality.rules import (
    AcceptedValues,
    Expression,
    NotNull,
    Relationship,
    Rule,
    Unique,
)

# Accepted values and bounds defined by the business.
CURRENCIES = ("INR",)
COUNTRIES = ("IN",)
SERVICE_LEVELS = ("standard", "expedited")
FIRST_YEAR = 2000

MEASURES = ("quantity", "amount", "order_value")


def _not_null_rules(model: str, *columns: str) -> list[Rule]:
    return [NotNull(model, column) for column in columns]


def _monetary_rules(model: str) -> list[Rule]:
    non_negative_rules = [Expression(model, measure, ">= 0") for measure in MEASURES]
    return [*non_negative_rules, AcceptedValues(model, "currency", CURRENCIES)]


DECLARED_RULES = (
    *_not_null_rules("sale_report", "order_id", "order_date", "sku"),
    AcceptedValues("sale_report", "currency", CURRENCIES),
    AcceptedValues(
        "sale_report", "ship_country", COUNTRIES, where="ship_country IS NOT NULL"
    ),
    *_not_null_rules("stg_sales", "order_id", "date", "status", "sku"),
    *_not_null_rules(
        "int_sales", "row_id", "order_id", "sku", "order_date", "currency", *MEASURES
    ),
    *_not_null_rules(
        "int_sales", "order_status", "is_cancelled", "fulfilment", "sales_channel"
    ),
    *_not_null_rules("int_sales", "ship_city", "ship_state", "ship_country"),
    AcceptedValues("int_sales", "order_status", ORDER_STATUSES),
    *_monetary_rules("int_sales"),
    *(NotNull(dimension.name, dimension.key) for dimension in DIMENSIONS),
    *(Unique(dimension.name, dimension.key) for dimension in DIMENSIONS),
    *_not_null_rules(DATE.name, "order_date", "year", "month", "day"),
    Unique(DATE.name, "order_date"),
    Expression(DATE.name, "year", f">= {FIRST_YEAR}"),
    AcceptedValues(DATE.name, "month", tuple(range(1, 13))),
    Expression(DATE.name, "day", ">= 1"),
    Expression(DATE.name, "day", "<= 31"),
    *_not_null_rules(PRODUCT.name, *PRODUCT.natural_key, "category"),
    *_not_null_rules(LOCATION.name, "ship_city", "ship_state", "ship_country"),
    *_not_null_rules(CHANNEL.name, *CHANNEL.natural_key),
    AcceptedValues(CHANNEL.name, "ship_service_level", SERVICE_LEVELS),
    *_not_null_rules(ORDER_STATUS.name, "order_status", "is_cancelled"),
    AcceptedValues(ORDER_STATUS.name, "order_status", ORDER_STATUSES),
    # The location key is nullable because an order line may have no postal code.
    *(NotNull(FACT, column) for column in FACT_COLUMNS if column != LOCATION.key),
    *(
        Relationship(FACT, dimension.key, dimension.name, dimension.key)
        for dimension in DIMENSIONS
    ),
    *_monetary_rules(FACT),
)


def get_rules_for_models(*models: str) -> list[Rule]:
    return [rule for rule in DECLARED_RULES if rule.model in models]
