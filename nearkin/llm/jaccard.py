"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

All sets are sorted in one global order, rarest shingle first. If two sets must share ``overlap`` shingles to match,
their first ``k`` common shingles lie within the first ``size - overlap + k`` of each. A longer prefix therefore reads
more postings, but lets the join require ``k`` shared prefix shingles before it verifies a pair.
Each set uses the ``k`` with the lowest estimated cost.

Shingles from a shared passage, or around one word of a template, occur in exactly the same sets. These co-occurring
shingles are adjacent in the order and are merged into one weighted posting, so a pair is joined once for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from nearkin.llm.id_flags import bloom_prefilter, with_flags
from nearkin.llm.shingles import (
    SKETCH_BITS,
    SKETCH_COLUMNS,
    with_shingles,
    with_sketched_shingles,
)
from nearkin.llm.workspace import workspace
from nearkin.operators.graphs.components import connected_components
from nearkin.plans.frames import as_side
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import DuplicateGroups, join_aggregates

# Verifying this many shingles costs about as much as joining one posting.
SHINGLES_PER_POSTING = 20
# The prefilter's sample fraction, as a multiple of the fraction of a set that its prefix covers.
SIEVE_MARGIN = 1.6
# Posting lists are bucketed by digest, about this many sets each, so equal-sized sets join in one direction only.
LOT_SETS = 32
MAX_LOTS = 32
PAIR = ["digest_1", "digest_2"]


@dataclass(frozen=True)
class JaccardRules:
    """Match criteria and join tuning options. The last two settings never change the result.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Similarity threshold. Texts match if ``100 * intersection >= percent * union``.
        max_matches: Maximum number of shared prefix shingles that a set may require.
        crowd_size: A shingle that occurs in more prefixes than this is treated as a hot key.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 6
    crowd_size: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "percent must be 1 to 100, and shingle_words and max_matches at least 1"
            )

    def spare(self) -> Column:
        """Return the maximum number of a set's ``size`` shingles that can be missing from a matching set."""
        return expr(f"size * {100 - self.percent} div 100")

    def overlap(self, size_1: str, size_2: str) -> Column:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return expr(
            f"(({size_1} + {size_2}) * {self.percent} + {99 + self.percent}) div {100 + self.percent}"
        )


def find_near_duplicate_groups(
    documents: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's set is its distinct shingles,
    or its whole word sequence if that is shorter than one shingle. A null or wordless text has an empty set
    and matches nothing. Duplicate rows are treated like any other duplicate, and a null id is never the smallest.
    No match is missed, barring 64-bit hash collisions. Other columns are not read.

    Identical sets are deduplicated before the join, and large near-duplicate clusters are first linked to their
    most representative member, so neither needs its pairs enumerated. The cost remains quadratic, though spread
    over many tasks, for large groups of sets that share their rarest shingles but do not match.
    """
    texts = documents.select("doc_id", "text")
    with workspace(texts.sparkSession) as persist:
        rows, distinct_sets, edges = _self_join(texts, rules)
        component_ids = _assign_component_ids(distinct_sets, edges)
        labeled = join_aggregates(rows, component_ids, ["digest"], "left")
        return persist(
            labeled.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, rules: JaccardRules = JaccardRules()
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns.

    Only duplicates are dropped: unrelated texts are kept even if they share an id or have none. Within a group,
    null ids sort last and ties are broken by text digest. Among rows with the same id and text, a single
    row is kept, chosen by hash.

    An id whose rows are all dropped or all kept is resolved with a single flag. Only the rows of a ``contested`` id,
    which has both outcomes, are joined on their text digests.
    """
    text_digest = unhex(sha2("text", 256)).alias("text_digest")
    with workspace(documents.sparkSession) as persist:
        rows, _, edges = _self_join(
            documents.select("doc_id", "text", text_digest), rules
        )
        dedup_flags = persist(_compute_dedup_flags(rows, edges))
    id_flags = dedup_flags.groupBy("key.doc_id").agg(
        expr("NOT any(leads) AS gone"),
        expr("any(leads) AND any(repeated OR NOT leads) AS contested"),
    )
    key = struct("doc_id", text_digest).alias("key")
    flagged = with_flags(
        documents.select("doc_id", key, struct("*").alias("row")), id_flags, "doc_id"
    )
    retained = flagged.filter("NOT (gone OR contested)").select("row.*")
    if id_flags.filter("contested").isEmpty():
        return retained
    canonical_rows = flagged.filter("contested").join(
        dedup_flags.filter("leads"), "key", "left_semi"
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return retained.union(
        canonical_rows.groupBy("key").agg(min_hash_row).select("row.*")
    )


def _self_join(
    texts: DataFrame, rules: JaccardRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows with their set's ``digest`` in place of the text, the distinct sets, and the match edges."""
    sample_fraction = SIEVE_MARGIN * (100 - rules.percent) / 100
    rows = materialize(
        with_shingles(texts, rules.shingle_words, sample_fraction).drop("text")
    )
    distinct_sets = materialize(
        rows.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("first_id"))
    )
    candidate_ids = _filter_linkable_classes(rows, distinct_sets, rules).selectExpr(
        "first_id AS doc_id", "true AS wanted"
    )
    candidates = (
        with_flags(texts, candidate_ids, "doc_id").filter("wanted").drop("wanted")
    )
    sets = (
        with_sketched_shingles(candidates, rules.shingle_words)
        .drop(*texts.columns)
        .dropDuplicates(["digest"])
    )
    return rows, distinct_sets, _links(materialize(sets), rules)


def _compute_dedup_flags(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag whether each (id, text) ``key`` is first in its group (``leads``) and has duplicate rows (``repeated``).

    Keys and groups are structs, so null fields compare as equal. An id can span groups, so it cannot be the group key.
    """
    components = connected_components(edges.toDF("node_1", "node_2")).withColumnRenamed(
        "node", "digest"
    )
    keys = rows.groupBy("doc_id", "text_digest", "digest").agg(
        expr("count(*) > 1 AS repeated")
    )
    members = materialize(
        join_aggregates(keys, components, ["digest"], "left").selectExpr(
            "struct(doc_id, text_digest) AS key",
            "struct(component, if(component IS NULL, digest, NULL) AS digest) AS family",
            "digest IS NOT NULL AS has_words",
            "repeated",
        )
    )
    first_key = expr("min(struct(key.doc_id IS NULL, key)).key AS first_key")
    groups = (
        members.filter("has_words")
        .groupBy("family")
        .agg(first_key, count("*").alias("n_keys"))
        .filter("n_keys > 1")
    )
    joined = join_aggregates(members, groups, ["family"], "left")
    return joined.selectExpr(
        "key", "first_key IS NULL OR key = first_key AS leads", "repeated"
    )


def _filter_linkable_classes(
    rows: DataFrame, distinct_sets: DataFrame, rules: JaccardRules
) -> DataFrame:
    """Filter out sets that cannot match because their prefix contains only shingles unique to them.

    Counting a fixed slice of the hash range across all texts is enough to rule out most texts without
    duplicates. Only the remaining sets need all their shingles counted and sorted.
    """
    exploded = rows.select(
        xxhash64("digest").alias("owner"), explode("shingles").alias("shingle")
    )
    owners = exploded.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    with_counts = distinct_sets.join(
        unique_counts, xxhash64("digest") == col("owner"), "left"
    )
    return with_counts.filter(coalesce("n_private", lit(0)) <= rules.spare())


def _links(sets: DataFrame, rules: JaccardRules) -> DataFrame:
    """Return edges between sets that yield the same connected components as the full similarity join."""
    postings = materialize(build_prefix_postings(sets, rules))
    hot_shingles = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), F.min(struct("rarity", "digest")).alias("centre")
    )
    hot_shingles = materialize(
        hot_shingles.filter(col("n_sets") > rules.crowd_size).select(
            "shingle", "centre"
        )
    )
    stars = materialize(
        _assign_stars(postings.join(hot_shingles, "shingle"), sets, rules)
    )
    clustered = postings.join(stars, "digest", "left").withColumn(
        "star", coalesce("star", "digest")
    )
    return _verified(
        _candidates(materialize(clustered.drop("rarity")), hot_shingles, rules),
        sets,
        rules,
    ).union(stars)


def _assign_stars(
    hot_postings: DataFrame, sets: DataFrame, rules: JaccardRules
) -> DataFrame:
    """Assign a ``star`` cluster to each set that matches a hot shingle's ``centre``, its most representative set.

    The cluster id is the digest of the most representative matching centre, or of the centre that it matches in turn.
    """
    centre_pairs = hot_postings.selectExpr(
        "digest AS digest_1", "centre.digest AS digest_2", "centre"
    )
    matched = _verified(
        centre_pairs.filter("digest_1 <> digest_2").distinct(), sets, rules
    )
    best_centres = materialize(
        matched.groupBy("digest_1").agg(F.min("centre")["digest"].alias("digest_2"))
    )
    two_hop = best_centres.join(
        best_centres.toDF("digest_2", "beyond"), "digest_2", "left"
    )
    return two_hop.selectExpr(
        "digest_1 AS digest", "coalesce(beyond, digest_2) AS star"
    )


def build_prefix_postings(sets: DataFrame, rules: JaccardRules) -> DataFrame:
    """Build one posting per run of co-occurring shingles in a set's longest prefix, keyed by its smallest ``shingle``.

    The run starts at the zero-based ``position`` and has ``weight`` shingles. ``matches`` is the k chosen for the set,
    and ``rarity`` is low for a set that is representative of its neighbours.
    """
    exploded = sets.select(
        xxhash64("digest").alias("owner"), explode("shingles").alias("shingle")
    )
    counts = exploded.groupBy("shingle").agg(
        count("*").alias("n_sets"), bit_xor("owner").alias("owners")
    )
    cooccurring = counts.filter("n_sets > 1").groupBy("n_sets", "owners")
    cooccurring = materialize(
        cooccurring.agg(
            F.min("shingle").alias("shingle"), count("*").alias("weight")
        ).drop("owners")
    )
    ranked = (
        bloom_prefilter(exploded, cooccurring, "shingle")
        .join(cooccurring, "shingle")
        .groupBy("owner")
    )
    ranked = ranked.agg(
        sort_array(collect_list(struct("n_sets", "shingle", "weight"))).alias("shared"),
        F.sum("weight").alias("n_shared"),
        F.sum(col("weight") / col("n_sets")).alias("rarity"),
    )
    n_unique = col("size") - col("n_shared")
    max_prefix_length = rules.spare() + rules.max_matches
    with_metadata = ranked.join(
        sets.drop("shingles"), xxhash64("digest") == col("owner")
    )
    entries = with_metadata.filter(n_unique <= rules.spare()).select(
        "digest",
        "size",
        *SKETCH_COLUMNS,
        ((col("rarity") + n_unique) / col("size")).alias("rarity"),
        n_unique.alias("n_private"),
        inline(F.slice("shared", 1, (max_prefix_length - n_unique).cast("int"))),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("digest").orderBy("n_sets", "shingle")
    )
    positioned = entries.withColumn(
        "position", col("n_private") + cumulative_weight - col("weight")
    )
    bucket = expr(
        f"int(conv(hex(left(digest, 1)), 16, 10)) * least(n_sets div {LOT_SETS}, {MAX_LOTS}) div 256"
    )
    postings = positioned.filter(col("position") < max_prefix_length).withColumns(
        {"matches": _cheapest_k(rules), "lot": bucket}
    )
    return postings.drop("n_sets", "n_private")


def _cheapest_k(rules: JaccardRules) -> Column:
    """Return the k with the lowest estimated prefix cost for a set, preferring the highest k on a tie.

    The cost covers reading other sets' postings and verifying candidates. A candidate needs k shared shingles and is
    verified unless the sketches prune it, which is less likely the more shingles may differ. The prefix therefore
    grows while the next shingles are rare, and stops before a frequent one.
    """
    sketch_pass_rate = least((4 * rules.spare() / SKETCH_BITS) ** 2, lit(1.0))
    cost_per_candidate = sketch_pass_rate * col("size") / SHINGLES_PER_POSTING

    def score_k(k: int) -> Column:
        effective_weight = least("weight", lit(k), rules.spare() + k - col("position"))
        cost = when(
            effective_weight > 0,
            (col("n_sets") - 1) * (1 + effective_weight / k * cost_per_candidate),
        )
        total_cost = F.sum(cost).over(Window.partitionBy("digest"))
        return when(
            col("size") - rules.spare() >= k,
            struct((-total_cost).alias("gain"), lit(k).alias("k")),
        )

    return array_max(array(*map(score_k, range(1, rules.max_matches + 1))))["k"]


def _candidates(
    postings: DataFrame, crowds: DataFrame, rules: JaccardRules
) -> DataFrame:
    """Return pairs from different star clusters that share as many prefix shingles as the larger set requires."""
    hamming_distance = " + ".join(
        f"bit_count({name}_1 ^ {name}_2)" for name in SKETCH_COLUMNS
    )
    prefix_weight = expr(
        "least(weight_1, least(size_1 - position_1, size_2 - position_2) - overlap + matches_1)"
    )
    candidates = _meetings(postings, crowds, rules).filter(
        f"""star_1 <> star_2 AND (size_2 < size_1 OR digest_2 < digest_1)
        AND {hamming_distance} <= size_1 + size_2 - 2 * overlap"""
    )
    overlaps = (
        candidates.filter(prefix_weight > 0)
        .groupBy(*PAIR, "matches_1")
        .agg(F.sum(prefix_weight).alias("n_shared"))
    )
    return overlaps.filter("n_shared >= matches_1").select(*PAIR)


def _meetings(postings: DataFrame, crowds: DataFrame, rules: JaccardRules) -> DataFrame:
    """Self-join the prefix postings on shingle, adding the ``overlap`` each pair requires.

    A shingle's posting lists are split by set size, and a probe skips lists in which no set can reach the required
    overlap. Long lists are salted. When a large star cluster contains a shingle, its sets are already connected.
    They probe only a second list of the shingle's other sets, so pairs within the cluster are never generated.
    All sets near such a cluster share many prefix shingles, so requiring more than one would only read more postings.
    """
    star_sizes = (
        postings.join(crowds, "shingle", "left_semi").groupBy("shingle", "star").count()
    )
    large_stars = star_sizes.filter(col("count") > rules.crowd_size).groupBy("shingle")
    flagged = join_aggregates(
        postings,
        large_stars.agg(expr("max(struct(count, star)).star AS main_star")),
        ["shingle"],
        "left",
    )
    flagged = flagged.withColumn("main", col("star").eqNullSafe(col("main_star")))

    position, size = col("position"), col("size")
    indexed = flagged.filter(
        position < size - rules.overlap("size", "size") + rules.max_matches
    )
    indexed = indexed.withColumn(
        "main", expr("explode(if(main, array(false), array(false, true)))")
    )
    indexed = indexed.drop("matches", "weight", "main_star")
    posting_lists = DuplicateGroups(
        indexed, ["shingle", "main", "size", "lot"], {"first": F.min(position)}
    )

    matches = expr("if(count(main_star) OVER (PARTITION BY digest) > 0, 1, matches)")
    probes = (
        flagged.withColumn("matches", matches)
        .filter(position < rules.spare() + col("matches"))
        .drop("main_star")
    )
    probes = as_side(probes, 1).withColumnsRenamed(
        {"shingle_1": "shingle_2", "main_1": "main_2"}
    )
    lookups = probes.join(as_side(posting_lists.groups, 2), ["shingle_2", "main_2"])
    lookups = lookups.withColumn("overlap", rules.overlap("size_1", "size_2")).filter(
        """size_2 >= overlap AND (size_2 < size_1 OR size_2 = size_1 AND lot_2 <= lot_1)
        AND position_1 < size_1 - overlap + matches_1 AND first_2 < size_2 - overlap + matches_1"""
    )
    return posting_lists.expand(lookups, 2)


def _verified(pairs: DataFrame, sets: DataFrame, rules: JaccardRules) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold."""
    shingle_sets = sets.select("digest", "size", "shingles")
    joined = pairs.join(as_side(shingle_sets, 1), "digest_1").join(
        as_side(shingle_sets, 2), "digest_2"
    )
    intersection_size = F.size(array_intersect("shingles_1", "shingles_2"))
    return joined.filter(intersection_size >= rules.overlap("size_1", "size_2")).select(
        *pairs.columns
    )


def _assign_component_ids(distinct_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct set with the smallest document id in its connected component."""
    components = connected_components(edges.toDF("node_1", "node_2")).withColumnRenamed(
        "node", "digest"
    )
    members = materialize(distinct_sets.join(components, "digest"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labeled = distinct_sets.join(
        join_aggregates(members, min_ids, ["component"]).select(
            "digest", "component_id"
        ),
        "digest",
        "left",
    )
    return labeled.select(
        "digest", coalesce("component_id", "first_id").alias("component_id")
    )
