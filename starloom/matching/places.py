"""Match free-text destinations to cities to deduplicate locations.

There is no city reference table, so one is inferred from the report: most buyers enter their city
correctly, and the postal code indicates which city the others mean. Frequencies count orders rather
than lines, because a buyer enters the destination once per order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_extract_all,
    size,
    when,
)

from starloom.functions.keys import surrogate_key
from starloom.functions.text import is_other_script, tidy_text
from starloom.models.dimensions import LOCATION, key_field
from starloom.models.lines import POSTAL_REGION, UNKNOWN, partition_lines_by_order
from starloom.operators.dedupe import first_per_key
from starloom.operators.frames import union_all
from starloom.operators.gathered import Gathered
from starloom.operators.lookup import lookup
from starloom.operators.spelling import find_fuzzy_matches
from starloom.registry import job
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize

LOCATION_KEY = LOCATION.natural_key
POSTAL_CODE_COLUMN = "ship_postal_code"
PLAIN_NAME_PATTERN = r"\A[0-9 ]*+[a-z][a-z0-9 .'-]*+(?<![ .'-])\z"
NAME_WORD_PATTERN = r"[a-z]++(?:['.-][a-z]++)*+|[0-9]++"

# A postal code's most frequent name always counts as a city if it has this many orders there.
MIN_CONFIDENT_LEAD = 5

# Maximum edit distance to any city in the state. The postal code's own city allows one edit per
# three letters, and is preferred unless another city is closer by more than this many edits.
MAX_TYPOS = 2

# Minimum orders for a city to be a fuzzy match candidate outside its own postal codes. Below this,
# a similar name is more likely a different small town.
WELL_KNOWN_ORDERS = 30


def aggregate_locations(orders: Gathered) -> DataFrame:
    """Return one row per location with a `place` ID, order and line counts, and normalised text."""
    aggregates = [F.min("row_id").alias("place"), count("*").alias("line_count")]
    per_order = orders.then(
        lambda lines: lines.groupBy("order_id", *LOCATION_KEY).agg(*aggregates)
    )
    places = (
        per_order.rows()
        .groupBy(*LOCATION_KEY)
        .agg(
            F.min("place").alias("place"),
            F.sum("line_count").alias("line_count"),
            count("*").alias("orders"),
        )
    )
    city_text = nullif(nullif(tidy_text(col("ship_city")), lit(UNKNOWN)), lit(""))
    return places.withColumns(
        {"text": city_text, "state": tidy_text(col("ship_state"))}
    )


def infer_known_cities(places: DataFrame) -> DataFrame:
    """Infer the valid city names, with their order counts as `support`.

    A city is the most frequent name in its postal codes. A typo may rank first in a low-volume code
    by chance, but most of its orders fall in codes where the correct name ranks first. Text with
    digits is more often an address, so it must reach `MIN_CONFIDENT_LEAD`.
    """
    plain_names = places.where(
        col("text").rlike(PLAIN_NAME_PATTERN) & isnotnull(POSTAL_CODE_COLUMN)
    )
    name_counts = _sum_orders_by(
        plain_names.withColumnRenamed("text", "city"), POSTAL_CODE_COLUMN, "city"
    )
    support = _sum_orders_by(name_counts, "city").toDF("city", "support")
    name_counts = lookup(name_counts, support, ["city"], spread=[POSTAL_CODE_COLUMN])
    top_names = first_per_key(
        name_counts, [POSTAL_CODE_COLUMN], [desc("orders"), desc("support"), "city"]
    )
    top_name_stats = top_names.groupBy("city", "support").agg(
        F.sum("orders").alias("led"), F.max("orders").alias("best_lead")
    )
    majority_condition = "led > 1 AND 2 * led > support AND city NOT RLIKE '[0-9]'"
    return top_name_stats.where(
        f"best_lead >= {MIN_CONFIDENT_LEAD} OR ({majority_condition})"
    ).select("city", "support")


def match_places(orders: Gathered) -> DataFrame:
    """Match each location in the cleaned order lines to a city and record the match method.

    `method` is 'name' if the text is a city name, 'address' if it contains one, 'spelling' if it is
    `typos` edits from one, 'script' if it is in another script and used in that city's postal
    codes, 'postal_code' if the city is missing, and 'unmatched' otherwise. Locations that resolve
    to the same place share a matched_location_sk; an unmatched location uses its own surrogate key.
    """
    places = materialize(aggregate_locations(orders), "places")
    cities = materialize(infer_known_cities(places), "cities")
    name_matches = places.withColumn("city", col("text"))
    name_matches = lookup(name_matches, cities, ["city"], spread=["place"], how="inner")
    local_cities = materialize(
        _get_most_frequent(name_matches, [POSTAL_CODE_COLUMN], "city").toDF(
            POSTAL_CODE_COLUMN, "local_city"
        ),
        "codes",
    )
    places = lookup(places, local_cities, [POSTAL_CODE_COLUMN], spread=["place"])

    candidates = union_all(
        [*_match_by_text(places, cities, name_matches), *_match_by_postal_code(places)]
    )
    cost = expr(f"coalesce(typos, 0) + if(city <=> local_city, 0, {MAX_TYPOS + 0.5})")
    best_matches = first_per_key(
        candidates, ["place"], [cost, desc(F.length("city")), "city", "method"]
    )
    matched = places.join(best_matches.drop("local_city"), "place", "left")
    return _with_canonical_state(materialize(matched, "matched-places"))


def _match_by_text(
    places: DataFrame, cities: DataFrame, name_matches: DataFrame
) -> list[DataFrame]:
    """Find candidates by phrase: exact matches, and fuzzy matches to local or in-state cities.

    The phrases are the full text and its word n-grams, where n is the word count of any city name.
    A typo may add or drop a space, so n-grams one word longer or shorter are also included.
    """
    ngram_sizes = cities.select(size(_extract_words("city"))).distinct().collect()
    ngram_sizes = {
        length + delta for (length,) in ngram_sizes for delta in (-1, 0, 1)
    } - {0}
    ngrams = [
        expr(
            f"transform(words, (word, at) -> array_join(slice(words, at + 1, {length}), ' '))"
        )
        for length in sorted(ngram_sizes)
    ]
    phrases = (
        places.where("text RLIKE '[a-z]'")
        .withColumn("words", _extract_words("text"))
        .withColumn("phrase", explode(array_distinct(concat(array("text"), *ngrams))))
        .selectExpr(
            "place", "state", "local_city", "phrase", "phrase = text AS is_whole"
        )
    )
    phrases = materialize(phrases, "phrases")

    city_names = cities.selectExpr("city AS phrase", "city", "0L AS distance")
    exact_matches = lookup(
        phrases, city_names, ["phrase"], spread=["place"], how="inner"
    )

    max_distance = "length(local_city) div 3"
    local_matches = (
        phrases.where(f"abs(length(phrase) - length(local_city)) <= {max_distance}")
        .selectExpr(
            "*", "local_city AS city", "levenshtein(phrase, local_city) AS distance"
        )
        .where(f"distance <= {max_distance}")
    )

    nonlocal_phrases = phrases.where("phrase IS DISTINCT FROM local_city")
    state_cities = (
        name_matches.where(col("support") >= WELL_KNOWN_ORDERS)
        .select("state", "city")
        .distinct()
    )
    fuzzy_matches = find_fuzzy_matches(
        nonlocal_phrases.select("state", "phrase").distinct(),
        "phrase",
        state_cities,
        "city",
        MAX_TYPOS,
    )
    fuzzy_matches = materialize(
        fuzzy_matches.where("distance BETWEEN 1 AND length(city) div 4"), "near-cities"
    )
    state_matches = lookup(
        nonlocal_phrases,
        fuzzy_matches,
        ["state", "phrase"],
        spread=["place"],
        how="inner",
    )

    method = "if(is_whole, if(distance = 0, 'name', 'spelling'), 'address')"
    return [
        _select_candidates(matches, method, "distance")
        for matches in (exact_matches, local_matches, state_matches)
    ]


def _extract_words(column: str) -> Column:
    return regexp_extract_all(column, lit(NAME_WORD_PATTERN), 0)


def _match_by_postal_code(places: DataFrame) -> list[DataFrame]:
    """Find candidates by postal code for places whose city text is missing or in another script."""
    other_script = places.where(is_other_script(col("text")))
    city_by_text = _get_most_frequent(
        other_script.dropna(subset="local_city"), ["text"], "local_city"
    )
    script_matches = lookup(
        other_script,
        city_by_text.toDF("text", "city"),
        ["text"],
        spread=["place"],
        how="inner",
    )
    postal_matches = places.where("text IS NULL AND local_city IS NOT NULL")
    postal_matches = postal_matches.withColumn("city", col("local_city"))
    return [
        _select_candidates(script_matches, "'script'", "NULL"),
        _select_candidates(postal_matches, "'postal_code'", "NULL"),
    ]


def _select_candidates(matches: DataFrame, method: str, typos: str) -> DataFrame:
    columns = [
        "place",
        "local_city",
        "city",
        f"{method} AS method",
        f"bigint({typos}) AS typos",
    ]
    return matches.selectExpr(*columns)


def _with_canonical_state(matched: DataFrame) -> DataFrame:
    """Assign each city its most frequent state, per postal region to separate same-name cities."""
    matched = matched.withColumn("region", expr(POSTAL_REGION))
    city_key = ["city", "region"]
    with_state = matched.where(isnotnull("city") & ~col("state").isin(UNKNOWN, ""))
    states = _get_most_frequent(with_state, city_key, "state").toDF(
        *city_key, "usual_state"
    )
    state = when(isnotnull("city"), coalesce("usual_state", lit(UNKNOWN)))
    canonical_key = surrogate_key("city", state, key_field(POSTAL_CODE_COLUMN))
    original_key = LOCATION.member_key()
    return lookup(matched, states, city_key, spread=["place"], nulls_match=True).select(
        original_key.alias(LOCATION.key),
        *LOCATION_KEY,
        "line_count",
        col("city").alias("matched_city"),
        state.alias("matched_state"),
        when(isnotnull("city"), canonical_key)
        .otherwise(original_key)
        .alias("matched_location_sk"),
        coalesce("method", lit("unmatched")).alias("method"),
        "typos",
    )


def _sum_orders_by(places: DataFrame, *key: str) -> DataFrame:
    return places.groupBy(*key).agg(F.sum("orders").alias("orders"))


def _get_most_frequent(places: DataFrame, key: list[str], value_col: str) -> DataFrame:
    """Return the value with the most orders for each key."""
    order_counts = _sum_orders_by(places, *key, value_col)
    return first_per_key(order_counts, key, [desc("orders"), value_col]).select(
        *key, value_col
    )


@job
def match_free_text_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match destinations entered as addresses, in another script or with typos to a known city."""
    report = read_source(spark, data_dir, "sale_report")
    return match_places(
        partition_lines_by_order(report, read_source(spark, data_dir, "state_mapping"))
    )
