"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Texts with the same prefix and set size pass or fail every filter together, so they are collapsed
into one group. Pairs of groups are filtered, then expanded to their members, which are verified.

When only the clusters are needed, pairs that are already connected can skip verification. This
keeps the cost linear for clusters of thousands of near-duplicates. First, each group is compared
only with the pivot group of each of its prefix shingles. Next, a sample of the still unconnected
texts is probed against all others, repeating while new edges are found. Finally, all remaining
cross-component pairs are verified, so that no edge between components is missed.
"""

from fractions import Fraction
from itertools import count
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    octet_length,
    posexplode,
    sha2,
    struct,
    substring,
    when,
)

from starloom.llm.columns import sanitize_utf8, uniform_draw
from starloom.llm.prefixes import build_ordered_sets
from starloom.operators.components import connected_components
from starloom.operators.lookup import lookup, shuffled_lookup
from starloom.operators.skew import SKEW_FACTOR, get_bucket_count, hash_bucket
from starloom.storage.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Maximum and preferred minimum bytes of text per shingling task.
CHUNK_BYTES = 8 << 20
MIN_CHUNK_BYTES = 256 << 10

# Approximate number of probe texts per shingle in the first round. Doubles every round.
INITIAL_PROBES = 8


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster (doc_id, text) rows by connecting pairs with Jaccard similarity >= `threshold`.

    Returns doc_id, `n_shingles`, `component_id` (the smallest doc_id in the connected component),
    `component_size`, and the `digest` of the text. Texts are split on ASCII whitespace, and A to Z
    are lowercased. Shingles are compared by 64-bit hashes.

    A text with fewer than `shingle_words` words is a single shingle. A null or blank text has no
    shingles and forms a singleton cluster. Duplicate rows are preserved. `component_id` is null
    only if every doc_id in the cluster is null. Other columns are ignored, and empty input produces
    empty output.
    """
    rows, shingle_sets = _shingle_documents(documents, shingle_words, threshold)
    components = _GroupJoin(shingle_sets, threshold).components()

    counts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    unique_texts = counts.join(shingle_sets.select("digest", "size"), "digest")
    unique_texts = materialize(
        _with_component(unique_texts, components), "text-classes"
    )
    clusters = unique_texts.groupBy("component").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("component_size")
    )
    labelled = _join_with_skew_handling(
        unique_texts, materialize(clusters, "classes"), ["component"], "digest"
    )
    return _join_with_skew_handling(rows, labelled, ["digest"], "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, component_id) AS component_id",
        "if(size = 0, 1L, component_size) AS component_size",
        "digest",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each cluster unchanged.

    Clusters come from `cluster_near_duplicates`. Rows with null or blank text are always kept. If a
    cluster has only null ids, one row is kept per distinct text.
    """
    clusters = cluster_near_duplicates(documents, shingle_words, threshold)
    canonical_ids = clusters.where("component_size > 1").select(
        "digest", struct("component_id")
    )
    canonical_ids = materialize(
        canonical_ids.toDF("digest", "class").distinct(), "keepers"
    )
    rows = documents.select(struct("*").alias("row"), "doc_id", text_digest("text"))
    labelled = lookup(rows, canonical_ids, ["digest"], spread=["doc_id"])
    canonical = labelled.where("class IS NOT NULL AND doc_id <=> class.component_id")
    deduplicated = labelled.where("class IS NULL").unionByName(
        canonical.dropDuplicates(["digest"])
    )
    return deduplicated.select("row.*")


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return all similar pairs of distinct texts as `doc_a` < `doc_b`, with their `similarity`.

    Each text is identified by the smallest doc_id among its exact duplicates, and is excluded if it
    has only null ids. Rows are otherwise handled as in `cluster_near_duplicates`. Prefer that
    function for a corpus with large clusters, as the number of pairs is quadratic in cluster size.
    """
    rows, shingle_sets = _shingle_documents(documents, shingle_words, threshold)
    edges = _GroupJoin(shingle_sets, threshold).links()
    doc_ids = rows.groupBy("digest").agg(F.min("doc_id")).dropna()
    with_id_a = _join_with_skew_handling(edges, doc_ids.toDF("a", "id_a"), ["a"], "b")
    return _join_with_skew_handling(
        with_id_a, doc_ids.toDF("b", "id_b"), ["b"], "a"
    ).selectExpr(
        "least(id_a, id_b) AS doc_a", "greatest(id_a, id_b) AS doc_b", "similarity"
    )


def text_digest(text: Column | str) -> Column:
    return substring(sha2(sanitize_utf8(text), 256), 1, 32).alias("digest")


class _GroupJoin:
    """Similarity self-join over grouped shingle sets, using an inverted index of their prefixes."""

    def __init__(self, shingle_sets: DataFrame, threshold: float):
        shingle_sets = shingle_sets.where(F.size("prefix") > 0)
        self.sets = shingle_sets.select("digest", "size", "shared")
        self.threshold = _as_fraction(threshold)
        group_key = text_digest(
            concat_ws(",", "size", col("prefix").cast("array<string>"))
        )
        self.members = materialize(
            shingle_sets.select(group_key.alias("group"), "digest", "size", "prefix"),
            "members",
        )
        representative = F.min("digest").alias("leader")
        groups = self.members.groupBy("group", "size", "prefix").agg(representative)
        # `rest` counts a set's shingles from this position onward. At the last prefix position it
        # equals the minimum required overlap.
        num, denom = self.threshold.as_integer_ratio()
        rest_expr = f"(size * {num} + {denom - 1}) div {denom} + size(prefix) - 1 - place AS rest"
        postings = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        self.postings = materialize(
            postings.selectExpr("shingle", "group", "leader", "size", rest_expr),
            "postings",
        )

    def links(self) -> DataFrame:
        """Return all pairs that meet the similarity threshold.

        The smaller set of a pair must also be able to match a set of its own size, so one side of
        the join is pre-filtered.
        """
        short_prefixes = self.postings.where(self._reaches("rest", "size", "size"))
        other_postings = short_prefixes.selectExpr(
            "shingle", "struct(group, size, rest) AS other"
        )
        joined = _join_with_skew_handling(
            self.postings, other_postings, ["shingle"], "group"
        )
        candidates = joined.where(
            self._reaches("least(rest, other.rest)", "size", "other.size")
        )
        group_pairs = candidates.selectExpr(
            "least(group, other.group) AS group",
            "greatest(group, other.group) AS other",
        )
        members = self.members.select("group", "digest")
        group_pairs = materialize(group_pairs.distinct(), "group-pairs")
        expanded_a = _join_with_skew_handling(
            members.toDF("group", "a"), group_pairs, ["group"], "a"
        )
        pairs = _join_with_skew_handling(
            expanded_a, members.toDF("other", "b"), ["other"], "a"
        )
        return self._verified(pairs.where("group != other OR a < b"))

    def components(self) -> DataFrame:
        """Return the `component` of each `node`, the digest of a text with at least one edge."""
        edges = self._verified(self._pairs_with_pivots())
        for num_probes in (INITIAL_PROBES << attempt for attempt in count()):
            components = connected_components(edges)
            members, postings = self._contested(components)
            new_edges = self._verified(
                self._pairs_across(members, postings, num_probes)
            )
            is_complete = postings.where(
                f"outside AND outsiders > {num_probes}"
            ).isEmpty()
            if not is_complete and new_edges.isEmpty():
                new_edges = self._verified(self._pairs_across(members, postings, inf))
                is_complete = True
            edges = edges.unionByName(new_edges)
            if is_complete:
                return (
                    components if new_edges.isEmpty() else connected_components(edges)
                )

    def _reaches(self, overlap: str, size: str, other_size: str) -> Column:
        """Build a predicate for whether sets with these sizes and overlap meet the threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return expr(
            f"bigint({overlap}) * {num + denom} >= ({size} + {other_size}) * {num}"
        )

    def _pairs_with_pivots(self) -> DataFrame:
        """Pair members with the representatives of their group and of each prefix shingle's pivot.

        The pivot is the group with the largest fraction of its set remaining at that shingle.
        """
        pivot_rank = struct(expr("rest / size"), "leader", "size", "rest")
        pivots = self.postings.groupBy("shingle").agg(F.max(pivot_rank).alias("pivot"))
        joined = _join_with_skew_handling(self.postings, pivots, ["shingle"], "group")
        can_match_own = self._reaches("rest", "size", "size")
        can_match_pivot = self._reaches("least(rest, pivot.rest)", "size", "pivot.size")
        targets = [
            when(can_match_own, col("leader")),
            when(can_match_pivot, col("pivot.leader")),
        ]
        group_pairs = joined.select(
            "group", explode(array(*targets)).alias("b")
        ).dropna()
        group_pairs = materialize(group_pairs.distinct(), "group-pairs")
        members = self.members.select("group", col("digest").alias("a"))
        return _join_with_skew_handling(members, group_pairs, ["group"], "a").where(
            "a != b"
        )

    def _contested(self, components: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split groups by component and return the subgroups' members and candidate postings.

        Candidate postings are those of shingles shared by multiple components. A subgroup (`part`)
        is `outside` if it is not in the shingle's largest component, and `early` if it could still
        match a set of its own size.
        """
        members = _with_component(
            self.members.select("group", "digest"), components
        ).select(
            "digest",
            "group",
            struct("group", "component").alias("part"),
            uniform_draw("digest").alias("draw"),
        )
        members = materialize(members, "group-parts")
        subgroups = members.groupBy("group", "part").agg(
            F.count("*").alias("texts"), F.min("draw").alias("draw")
        )
        postings = _join_with_skew_handling(
            materialize(subgroups, "parts"), self.postings, ["group"], "part"
        )

        component_stats = postings.groupBy("shingle", "part.component").agg(
            F.sum("texts").alias("texts"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max(struct("texts", "component"))["component"].alias("largest"),
            (F.sum("texts") - F.max("texts")).alias("outsiders"),
            F.min("size").alias("least_size"),
        )
        shingle_stats = materialize(
            shingle_stats.where("outsiders > 0"), "contested-shingles"
        )
        shared_postings = _join_with_skew_handling(
            postings, shingle_stats, ["shingle"], "part"
        )
        candidates = shared_postings.where(
            self._reaches("rest", "size", "least_size")
        ).select(
            *("shingle", "part", "size", "rest", "draw", "outsiders"),
            expr("part.component != largest").alias("outside"),
            self._reaches("rest", "size", "size").alias("early"),
        )
        return members, materialize(candidates, "contested-postings")

    def _pairs_across(
        self, members: DataFrame, postings: DataFrame, num_probes: float
    ) -> DataFrame:
        """Return cross-component pairs that pass the group filters and include a probe text.

        Any passing pair has one side `outside` and one `early`, so no other pairs are considered.
        """
        outside = postings.where("outside").withColumn(
            "share", num_probes / col("outsiders")
        )
        other_postings = postings.selectExpr(
            "shingle",
            "explode(if(early, array(true, false), array(true))) AS early",
            "struct(part, size, rest) AS other",
        )
        joined = _join_with_skew_handling(
            other_postings, outside.where("draw < share"), ["shingle", "early"], "other"
        )
        subgroup_pairs = (
            joined.where("part.component != other.part.component")
            .where(self._reaches("least(rest, other.rest)", "size", "other.size"))
            .groupBy("part", col("other.part").alias("other"))
            .agg(F.max("share").alias("share"))
        )
        members_a = members.selectExpr("part", "digest AS a", "draw")
        expanded_a = _join_with_skew_handling(
            members_a, materialize(subgroup_pairs, "group-pairs"), ["part"], "a"
        )
        members_b = members.selectExpr("part AS other", "digest AS b")
        pairs = _join_with_skew_handling(
            members_b, expanded_a.where("draw < share"), ["other"], "b"
        )
        return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate digest pairs (a, b) to those that meet the similarity threshold."""
        pairs = materialize(pairs.select("a", "b"), "candidates")
        joined = pairs
        for side, other in ("ab", "ba"):
            sets = self.sets.toDF(side, f"{side}_size", f"{side}_set")
            joined = shuffled_lookup(
                joined,
                sets,
                [side],
                spread=[other],
                how="inner",
                nulls_match=False,
                sized_by=pairs,
            )
        with_overlap = joined.withColumn(
            "overlap", F.size(array_intersect("a_set", "b_set"))
        )
        matches = with_overlap.where(self._reaches("overlap", "a_size", "b_size"))
        similarity_expr = "overlap / (a_size + b_size - overlap) AS similarity"
        return materialize(matches.selectExpr("a", "b", similarity_expr), "links")


def _shingle_documents(
    documents: DataFrame, shingle_words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the (doc_id, digest) rows and the output of `build_ordered_sets`."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    texts = documents.select(
        "doc_id", text_digest("text"), sanitize_utf8("text").alias("text")
    )
    rows = materialize(
        texts.withColumn("bytes", octet_length("text")).drop("text"), "digests"
    )
    texts, num_chunks = _reduce_duplicate_skew(texts.drop("doc_id"), rows)
    shingle_sets = build_ordered_sets(
        texts, num_chunks, shingle_words, _as_fraction(threshold)
    )
    return rows, materialize(shingle_sets, "shingle-sets")


def _as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so filters and verification use integer arithmetic."""
    return Fraction(threshold).limit_denominator(10**6)


def _reduce_duplicate_skew(texts: DataFrame, rows: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate texts in skewed hash buckets, and return the texts and the number of chunks.

    Remaining duplicates are dropped later within their chunk, which saves a shuffle of all texts.
    """
    spark = texts.sparkSession
    bucket = hash_bucket(spark, ["digest"])
    bucket_bytes = dict(rows.groupBy(bucket).sum("bytes").collect())
    total_bytes = sum(bucket_bytes.values())
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = max(
        ceil(total_bytes / CHUNK_BYTES),
        min(num_partitions, total_bytes // MIN_CHUNK_BYTES),
        1,
    )
    mean_bytes = total_bytes / get_bucket_count(spark)
    skewed_buckets = [
        idx for idx, size in bucket_bytes.items() if size > SKEW_FACTOR * mean_bytes
    ]
    if not skewed_buckets:
        return texts, num_chunks
    is_skewed = bucket.isin(skewed_buckets)
    return (
        texts.where(~is_skewed).unionByName(texts.where(is_skewed).distinct()),
        num_chunks,
    )


def _with_component(texts: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(
        texts, components.toDF("digest", "component"), ["digest"], spread=["digest"]
    )
    return joined.withColumn("component", coalesce("component", "digest"))


def _join_with_skew_handling(
    rows: DataFrame, table: DataFrame, key: list[str], spread: str
) -> DataFrame:
    """Inner join on `key`, splitting the hot keys of `rows` unless `table` is small."""
    return lookup(rows, table, key, spread=[spread], how="inner")
