"""Approximate nearest neighbour search for sets over a small vocabulary, with cost linear in the number of sets.

The sets are sorted repeatedly, each time under a different random permutation of the items, and each is compared with
the next few. The chance that two sets share a prefix tracks their overlap, so similar sets are adjacent in some
ordering regardless of density (Bawa et al., "LSH Forest", 2005). NN-Descent then compares neighbours of neighbours
until no match improves (Dong et al., "Efficient k-nearest neighbor graph construction", 2011).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_position,
    bool_and,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
)

from claimloom.functions.frames import (
    repartition_for_fanout,
    estimate_num_partitions,
    union_all,
)
from claimloom.functions.values import nested_literal
from claimloom.operators.ordering import ROWS_PER_BLOCK, number_sorted_rows
from claimloom.operators.records import get_first_row_per_key
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import IterationCheckpointer, materialize

ORDERS = 32
COMPARISONS_PER_ORDERING = 3
NUM_NEIGHBOURS = 6


def find_similar_sets(
    owner_items: DataFrame,
    vocabulary: Sequence[str],
    min_size: int = 1,
    threshold: float = 0.5,
) -> DataFrame:
    """Match each ``owner`` with at least ``min_size`` ``item`` values to another owner with a similar set.

    Input rows must be distinct. Returns the ``match``, the number of ``shared`` items and the exact Jaccard
    ``similarity``, which is at least ``threshold``. The match is optimal or near-optimal for all but a few percent of
    owners. Owners of identical sets match each other, and their sets are deduplicated before the search.
    """
    word_cols = [f"word{i}" for i in range(len(vocabulary) // 64 + 1)]
    owner_sets = materialize(
        _build_bitsets(owner_items, vocabulary, word_cols).filter(
            size("items") >= min_size
        )
    )
    agg_exprs = [
        F.min("owner").alias("first"),
        F.max("owner").alias("last"),
        any_value("items").alias("items"),
    ]
    distinct_sets = materialize(owner_sets.groupBy(*word_cols).agg(*agg_exprs))
    set_count = distinct_sets.count()
    duplicate_sets = SkewAwareJoin(word_cols, owner_sets, set_count).join(
        owner_sets, distinct_sets.filter("first <> last").drop("items"), "owner"
    )
    exact_matches = duplicate_sets.selectExpr(
        "owner",
        "if(owner = first, last, first) AS match",
        "size(items) AS shared",
        "1D AS similarity",
    )

    graph = _build_knn_graph(
        distinct_sets.select(struct("first", *word_cols).alias("one"), "items"),
        word_cols,
        set_count,
    )
    near_matches = graph.selectExpr(
        "one.first AS owner", "other.first AS match", "shared", "similarity"
    )
    matches = union_all([exact_matches, near_matches]).filter(
        col("similarity") >= threshold
    )
    return get_first_row_per_key(matches, ["owner"], ["similarity DESC", "match"])


def _build_bitsets(
    owner_items: DataFrame, vocabulary: Sequence[str], word_cols: Sequence[str]
) -> DataFrame:
    """Encode each owner's set as an ``items`` array of vocabulary indices and as a bitset of 64-bit words."""
    item_index = (
        array_position(
            nested_literal(list(vocabulary), "array<string>"), col("item")
        ).cast("int")
        - 1
    )
    word_aggs = [
        expr(
            f"bit_or(if(position div 64 = {i}, shiftleft(1L, position % 64), 0L))"
        ).alias(word)
        for i, word in enumerate(word_cols)
    ]
    indexed = owner_items.withColumn("position", item_index).filter(
        col("position") >= 0
    )
    return indexed.groupBy("owner").agg(
        collect_list("position").alias("items"), *word_aggs
    )


def _build_knn_graph(
    sets: DataFrame, word_cols: Sequence[str], set_count: int
) -> DataFrame:
    """Build an approximate k-NN graph with edges from each set ``one`` to its nearest ``other`` sets.

    Each iteration compares a bounded number of pairs per set. Neighbours only ever improve, so a rejected pair would
    be rejected again. Only two-hop paths with an edge added in the previous iteration are therefore explored.
    """
    checkpointer = IterationCheckpointer()
    pairs = _generate_candidate_pairs(sets, set_count)
    score = -1
    num_partitions = estimate_num_partitions(
        sets.sparkSession, set_count * NUM_NEIGHBOURS**2
    )
    while True:
        graph = checkpointer.materialize(closest_pairs(pairs, word_cols))
        previous_score = score
        score = (
            graph.filter("rank = 1")
            .agg(F.sum(floor(col("similarity") * 1e6)))
            .first()[0]
        )
        if score == previous_score:
            return graph
        first_hop = graph.selectExpr(
            "one", "other.first AS via", "is_new AS leads_anew"
        )
        second_hop = graph.selectExpr("one.first AS via", "other", "is_new")
        paths = SkewAwareJoin(["via"], first_hop, set_count * NUM_NEIGHBOURS).join(
            first_hop, second_hop, "one.first", tasks=num_partitions
        )
        new_paths = paths.filter("leads_anew OR is_new")
        symmetric_pairs = new_paths.selectExpr(
            "stack(2, one, other, other, one) AS (one, other)", "true AS is_new"
        )
        pairs = union_all(
            [graph.selectExpr("one", "other", "false AS is_new"), symmetric_pairs]
        )


def _generate_candidate_pairs(sets: DataFrame, set_count: int) -> DataFrame:
    """Pair each set with the few before and after it in every ordering, keeping a set's pairs in one partition."""
    num_partitions = estimate_num_partitions(sets.sparkSession, set_count * ORDERS)
    sort_cols = ["ordering", "spelling", "one.first"]
    signatures = (
        repartition_for_fanout(sets, "one")
        .withColumn("ordering", explode(sequence(lit(1), lit(ORDERS))))
        .selectExpr(
            "one",
            "ordering",
            "sort_array(transform(items, item -> hash(ordering, item))) AS spelling",
        )
    )
    sorted_sets = (
        signatures.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("one")
    )
    numbered = number_sorted_rows(sorted_sets, spark_partition_id()).withColumn(
        "block", expr(f"position div {ROWS_PER_BLOCK}")
    )
    block_window = Window.partitionBy("block").orderBy("position")
    offsets = range(1, COMPARISONS_PER_ORDERING + 1)
    neighbours = array(
        *(
            window_fn("one", offset).over(block_window)
            for window_fn in (lag, lead)
            for offset in offsets
        )
    )
    candidates = (
        numbered.repartition(num_partitions, "block")
        .select("one", neighbours.alias("others"))
        .repartition(2 * num_partitions, "one")
    )
    return candidates.selectExpr("one", "explode(others) AS other", "true AS is_new")


def closest_pairs(pairs: DataFrame, word_cols: Sequence[str]) -> DataFrame:
    """Score pairs of sets by Jaccard similarity and keep the nearest neighbours of each ``one``, with their ``rank``.

    Duplicate pairs are merged, and ``is_new`` is true only if it is true for every duplicate.
    """

    def count_bits(operator: str) -> Column:
        return expr(
            " + ".join(
                f"bit_count(one.{word} {operator} other.{word})" for word in word_cols
            )
        )

    metrics = {
        "shared": count_bits("&"),
        "similarity": count_bits("&") / count_bits("|"),
    }
    scored = pairs.filter("one.first <> other.first").withColumns(metrics)
    rank = dense_rank().over(
        Window.partitionBy("one").orderBy(desc("similarity"), "other")
    )
    top_k = scored.withColumn("rank", rank).filter(col("rank") <= NUM_NEIGHBOURS)
    return top_k.groupBy("one", "other", *metrics, "rank").agg(
        bool_and("is_new").alias("is_new")
    )
