"""SimHash fingerprints of sliding word windows and Hamming distance search, in Spark SQL."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, inline, posexplode

from starloom.operators.lookup import lookup

BITS = 64

# A text has under 2^31 characters, so one 64-bit sum can pack the vote counters for two bits.
HALF = BITS // 2
ONE_IN_EACH_HALF = f"{(1 << HALF) + 1}L"


def compute_window_fingerprints(passages: DataFrame) -> DataFrame:
    """Compute the `fingerprint` and `offset` of every sliding window of `size` words in `words`.

    The `passage` column identifies each row. Each word's hash votes on every bit, weighted by the
    word's length. The totals are running sums that add the incoming word and subtract the outgoing
    one, so the cost does not depend on `size`. A row with fewer words forms a single window.
    """
    word_deltas = passages.select(
        "*", posexplode("words").alias("place", "word")
    ).selectExpr(
        "passage",
        "size",
        "place",
        "place - least(size, size(words)) + 1 AS offset",
        "xxhash64(word) AS enters",
        "length(word) AS gain",
        "xxhash64(get(words, place - size)) AS leaves",
        "coalesce(length(get(words, place - size)), 0) AS loss",
    )
    # Shuffle and sort while rows are narrow. Spark would otherwise add a column per sum first.
    word_deltas = word_deltas.repartition("passage").sortWithinPartitions(
        "passage", "place"
    )
    running_window = (
        "OVER (PARTITION BY passage ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    bit_votes = [
        f"sum({_bit_pair('enters', bit)} * gain - {_bit_pair('leaves', bit)} * loss) {running_window} "
        f"AS ayes_{bit}"
        for bit in range(HALF)
    ]
    total_votes = f"sum(gain - loss) {running_window} AS votes"
    totals = word_deltas.selectExpr(
        "passage", "size", "offset", total_votes, *bit_votes
    ).where("offset >= 0")

    # Bias each 32-bit counter so that its top bit is set exactly when it has a majority of votes.
    # The upper counter starts 2^31 lower to avoid overflow, which inverts its bit.
    bias = expr(f"{-(1 << HALF - 1) - 1}L - (votes div 2) * {ONE_IN_EACH_HALF}")
    bit_pairs = [
        f"shiftleft({_bit_pair(f'head_start + ayes_{bit}', HALF - 1)}, {bit})"
        for bit in range(HALF)
    ]
    return totals.withColumn("head_start", bias).selectExpr(
        "passage",
        "size",
        "offset",
        f"({' | '.join(bit_pairs)}) ^ {-1 << HALF}L AS fingerprint",
    )


def find_pairs_within_radius(
    probes: DataFrame, indexed: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Find all pairs of equal-size windows whose fingerprints are within Hamming distance `radius`.

    Both inputs come from `compute_window_fingerprints`. The result has the probe's passage and
    offset, the indexed passage as `match`, and their `distance`. Matching fingerprints differ by at
    most radius // num_blocks bits in at least one block. The index holds every such variant of
    every block, so an equi-join misses no pair.
    """
    bounds = list(
        pairwise(BITS * block // num_blocks for block in range(num_blocks + 1))
    )
    index = indexed.select(
        "size",
        col("passage").alias("match"),
        col("fingerprint").alias("other"),
        inline(_block_values(bounds, radius // num_blocks)),
    )
    index = index.withColumn("value", explode("values")).drop("values")
    probe_blocks = probes.select("*", inline(_block_values(bounds, 0)))
    probe_blocks = probe_blocks.withColumn("value", col("values")[0]).drop("values")
    candidates = lookup(
        probe_blocks,
        index,
        ["size", "block", "value"],
        spread=["passage", "offset"],
        how="inner",
    )
    distances = candidates.selectExpr(
        "passage", "offset", "match", "bit_count(fingerprint ^ other) AS distance"
    )
    return distances.where(col("distance") <= radius).distinct()


def _bit_pair(value: str, bit: int) -> str:
    """Build SQL that extracts `bit` from each half of `value` into that half's lowest bit."""
    return f"(shiftrightunsigned({value}, {bit}) & {ONE_IN_EACH_HALF})"


def _block_values(bounds: list[tuple[int, int]], max_flips: int) -> Column:
    """Enumerate the `values` of each fingerprint `block` with up to `max_flips` bits flipped."""
    blocks = []
    for block_id, (low, high) in enumerate(bounds):
        block_bits = f"shiftrightunsigned(shiftleft(fingerprint, {BITS - high}), {BITS - high + low})"
        masks = ", ".join(
            f"{sum(1 << bit for bit in flipped)}L"
            for num_flips in range(max_flips + 1)
            for flipped in combinations(range(high - low), num_flips)
        )
        values = (
            f"transform(array({masks}), mask -> mask ^ {block_bits})"
            if max_flips
            else f"array({block_bits})"
        )
        blocks.append(f"named_struct('block', {block_id}, 'values', {values})")
    return expr(f"array({', '.join(blocks)})")
