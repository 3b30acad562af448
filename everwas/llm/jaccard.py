"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes (Rong et al., 2013).
Each ordering is therefore a filter with no false negatives, and the filters can be combined:

1. Hash order needs no statistics. It prunes the many sets whose prefix shingles are almost all unique.
2. For the remaining sets, ascending frequency order generates candidate pairs, so boilerplate generates none.
3. A pair must also share prefix tokens under additional pseudorandom orderings before its overlap is computed.

Identical sets are deduplicated before the join. Near-duplicate clusters are not expanded into all pairs either:
sets are compared with a few pivots at a time, and pairs already in the same component are skipped.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from everwas.llm.blocks import (
    apply_in_blocks,
    enumerate_runs,
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
)
from everwas.llm.components import EDGES_PER_TASK, connected_components
from everwas.llm.frames import (
    MAX_BROADCAST_KEYS,
    bind_once,
    broadcast_if_small,
    persist_shared,
    row_key,
    aggregate_for_skew_join,
    with_struct_fields,
)
from everwas.llm.words import TokenizedTexts
from everwas.plans.scratch import checkpoint_to_parquet, work_area

_SET_KEY_COLUMNS = ["set_hash", "set_check"]
_ROW_KEY_COLUMNS = ["row_id", "row_hash"]
_SET_SUMMARY_SCHEMA = "n_shingles long, least long, set_hash long, set_check long"
_SHINGLE_CLASSES_SCHEMA = "size long, parts array<long>, shingles array<struct<shingle: long, part: long, holders: int>>"
# Extend the hash-order prefix by one shingle per this many in the set. The required overlap grows to match.
_PREFIX_SURPLUS = 16
# The number of pivots per token grows by this factor on each pass.
_PIVOT_GROWTH = 32


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Sets of `width`-word shingles match if their Jaccard similarity is at least `percent` / 100.

    `extra_orders` is the number of pseudorandom orderings. Texts are selected with a broadcast join for up to
    `broadcast_keys` keys, and a shuffle join otherwise. Like `edges_per_task`, these only affect performance.
    """

    width: int = 5
    percent: int = 75
    extra_orders: int = 2
    broadcast_keys: int = MAX_BROADCAST_KEYS
    edges_per_task: int = EDGES_PER_TASK

    def __post_init__(self):
        if self.width < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be 10 to 100 percent"
            )


def similarity_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Only ASCII letters are lowercased. A text shorter than the shingle width yields one shingle; a null or blank
    text yields none and matches nothing. Rows with null or duplicate ids are processed normally, and a component
    with only null ids has a null id. Other columns are ignored. Shingles are compared by 64-bit hashes.
    """
    with work_area(docs.sparkSession):
        components = _with_representatives(docs, join)
        return persist_shared(
            components.select(
                "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `similarity_components`, with its columns unchanged.

    Null ids sort last. Rows with the same id and text are deduplicated to one.
    """
    with work_area(docs.sparkSession):
        is_representative = (F.col("row_id") == F.col("leader.row_id")) & (
            F.col("row_hash") == F.col("leader.row_hash")
        )
        key_counts = (
            _with_representatives(docs, join)
            .groupBy(*_ROW_KEY_COLUMNS, is_representative.alias("leads"))
            .count()
        )
        duplicate_keys = persist_shared(
            key_counts.filter(~F.col("leads") | (F.col("count") > 1))
        )
    unique_docs = _filter_by_row_keys(docs, duplicate_keys, "left_anti", join)
    repeated_representatives = duplicate_keys.filter("leads")
    if repeated_representatives.isEmpty():
        return unique_docs
    duplicate_groups = _filter_by_row_keys(
        docs, repeated_representatives, "left_semi", join
    ).groupBy(*row_key())
    return unique_docs.union(
        duplicate_groups.agg(
            F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
        ).select("row.*")
    )


def _filter_by_row_keys(
    docs: DataFrame, keys: DataFrame, how: str, join: JaccardJoin
) -> DataFrame:
    keys = broadcast_if_small(keys.select(*_ROW_KEY_COLUMNS), join.broadcast_keys)
    return docs.join(
        keys,
        [key_col == keys[name] for key_col, name in zip(row_key(), _ROW_KEY_COLUMNS)],
        how,
    )


def _with_representatives(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's id, key and set size, plus the id and key of its component's representative as `leader`."""
    texts = docs.select("doc_id", "text").withColumns(
        dict(zip(_ROW_KEY_COLUMNS, row_key()))
    )
    summaries = checkpoint_to_parquet(
        with_struct_fields(
            texts,
            apply_in_blocks(
                partial(_summarize_sets, join), F.col("text"), _SET_SUMMARY_SCHEMA
            ),
        ).drop("text")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *_ROW_KEY_COLUMNS
    )
    distinct_sets = (
        summaries.filter("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "least")
        .agg(F.min(sort_key).alias("first"))
    )
    sets = checkpoint_to_parquet(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = checkpoint_to_parquet(
        _filter_by_hash_prefix(texts, sets, join).select(
            "least", "node", "first.row_id", "first.row_hash"
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates, join.broadcast_keys), _ROW_KEY_COLUMNS
    ).select("least", "node", "text")
    roots = _find_component_roots(
        checkpoint_to_parquet(
            _build_set_profiles(_find_shared_tokens(candidate_texts, join), join)
        ),
        join,
    )

    sets_with_roots = checkpoint_to_parquet(_with_roots(sets, roots))
    representatives = sets_with_roots.join(
        aggregate_for_skew_join(
            sets_with_roots, "root", F.min("first").alias("leader")
        ),
        "root",
    )
    return summaries.join(
        representatives.select(*_SET_KEY_COLUMNS, "leader"), _SET_KEY_COLUMNS, "left"
    ).withColumn("leader", F.coalesce("leader", sort_key))


def _filter_by_hash_prefix(
    texts: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Keep the sets whose hash-order prefix overlaps other sets' prefixes enough for a match to be possible.

    Counting the shingles unique to each set takes two aggregations and avoids a join on common shingles.
    """
    prefix = apply_in_blocks(
        partial(_compute_hash_prefixes, join),
        F.col("text"),
        "set_hash long, shingles array<long>",
    )
    prefix_shingles = with_struct_fields(texts, prefix).select(
        "set_hash", F.explode("shingles").alias("shingle")
    )
    set_hash_bounds = prefix_shingles.groupBy("shingle").agg(
        F.min("set_hash").alias("first"), F.max("set_hash").alias("last")
    )
    unique_counts = (
        set_hash_bounds.filter("first = last")
        .groupBy(F.col("first").alias("set_hash"))
        .count()
    )

    size = F.col("n_shingles")
    min_match_size = F.ceil(size * join.percent / 100)
    shared_count = (
        size
        - min_match_size
        + 1
        + F.floor(size / _PREFIX_SURPLUS)
        - F.coalesce("count", F.lit(0))
    )
    has_hash_collision = F.count("*").over(Window.partitionBy("set_hash")) > 1
    is_candidate = (
        shared_count > F.floor(min_match_size / _PREFIX_SURPLUS)
    ) | has_hash_collision
    return (
        sets.join(unique_counts, "set_hash", "left")
        .withColumn("suspect", is_candidate)
        .filter("suspect")
    )


def _find_shared_tokens(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each set's `size` and shared tokens, with each token's `weight` and `frequency` across sets.

    Shingles that occur in exactly the same sets collapse into one token, weighted by their count, so a shared
    passage takes one entry. Each block of texts emits every shingle once, with a digest of the block's sets that
    contain it (`part`). Near duplicates usually have the same minimum hash, so sorting by it colocates them.
    """
    partitioned_texts = texts.repartitionByRange("least", "node").dropDuplicates(
        ["least", "node"]
    )
    classes = apply_in_blocks(
        partial(_compute_shingle_classes, join),
        F.struct("node", "text"),
        _SHINGLE_CLASSES_SCHEMA,
    )
    sets = checkpoint_to_parquet(
        with_struct_fields(
            partitioned_texts.sortWithinPartitions("least", "node"), classes
        ).drop("least", "text")
    )
    shingle_window = Window.partitionBy("shingle")
    shingles = sets.select(F.inline("shingles")).select(
        "part",
        F.sum("holders").over(shingle_window).alias("frequency"),
        F.bit_xor("part").over(shingle_window).alias("token"),
    )
    tokens = (
        shingles.filter("frequency > 1")
        .groupBy("part", "frequency", "token")
        .agg(F.count("*").alias("weight"))
    )
    return sets.select("node", "size", F.explode("parts").alias("part")).join(
        tokens, "part"
    )


def _build_set_profiles(tokens: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each set's `size`, shared `tokens`, frequency-order prefix (`postings`) and other orderings' `prefixes`.

    Shingles unique to one set sort first in every ordering and can be omitted.
    """
    sort_keys = [
        F.col("frequency"),
        *(F.xxhash64("token", F.lit(seed)) for seed in range(join.extra_orders)),
    ]
    descending_windows = [
        Window.partitionBy("node", "size").orderBy(sort_key.desc(), F.desc("token"))
        for sort_key in sort_keys
    ]
    suffix_weights = F.array(
        *(F.sum("weight").over(window) for window in descending_windows)
    )
    # A set's first token has no predecessor, so use the node id as a unique sentinel.
    previous_token = F.coalesce(F.lead("token").over(descending_windows[0]), "node")

    def collect_prefix(order_index: int, entry: Column) -> Column:
        return F.collect_list(
            F.when(
                100 * F.col("rests")[order_index] >= join.percent * F.col("size"), entry
            )
        )

    # The size of the largest set that can match this one if this is their first shared token.
    max_match_size = F.floor(
        F.col("rests")[0] * (100 + join.percent) / join.percent
    ) - F.col("size")
    ranked_tokens = tokens.withColumns(
        {"rests": suffix_weights, "previous": previous_token}
    )
    profiles = ranked_tokens.groupBy("node", "size").agg(
        F.collect_list(F.struct("token", "weight")).alias("tokens"),
        collect_prefix(
            0, F.struct("token", "previous", max_match_size.alias("reach"))
        ).alias("postings"),
        F.array(
            *(
                collect_prefix(order_index, F.col("token"))
                for order_index in range(1, len(sort_keys))
            )
        )
        .cast("array<array<long>>")
        .alias("prefixes"),
    )
    return profiles.filter(F.size("postings") > 0)


def _find_component_roots(profiles: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the component roots of matched sets, iterating until no token's postings span two components.

    Each pivot is compared with all sets in its token's posting list from other components, then removed from it.
    """
    postings = profiles.select("node", "size", F.inline("postings"))
    roots = profiles.select("node", F.col("node").alias("root")).limit(0)
    for pass_index in count():
        unresolved_postings = checkpoint_to_parquet(
            _select_unresolved_postings(_with_roots(postings, roots), pass_index)
        )
        if unresolved_postings.isEmpty():
            return roots
        edges = checkpoint_to_parquet(
            _verify_pairs(_generate_pivot_pairs(unresolved_postings), profiles, join)
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges), join.edges_per_task)
        postings = unresolved_postings.filter("more_passes AND NOT is_pivot").select(
            *postings.columns
        )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_unresolved_postings(postings: DataFrame, pass_index: int) -> DataFrame:
    """Return the postings that could still connect two components, flagging the pivots for this pass.

    A node's random value is the same for all tokens, so a near-duplicate cluster reuses the same few pivots.
    In a token's last pass, every set outside its largest component is a pivot.
    """
    randomized_postings = postings.withColumn(
        "lot", F.pmod(F.xxhash64("node", F.lit(pass_index)), F.lit(2**52)) / 2**52
    )
    agg_specs = {
        "first_lot": (F.min, "lot"),
        "least_size": (F.min, "size"),
        "most_reach": (F.max, "reach"),
        "low_previous": (F.min, "previous"),
        "high_previous": (F.max, "previous"),
    }
    component_stats = randomized_postings.groupBy("token", "root").agg(
        F.count("*").alias("sets"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in agg_specs.items()
        ),
    )
    token_stats = aggregate_for_skew_join(
        component_stats,
        "token",
        F.sum("sets").alias("members"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.max(F.struct("sets", "root"))["root"].alias("largest"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
    )
    target_pivots = float(_PIVOT_GROWTH**pass_index)
    needs_more_passes = (F.col("members") > target_pivots + 1) & (
        F.col("outsiders") > target_pivots / _PIVOT_GROWTH
    )
    is_sampled = F.col("lot") <= (
        target_pivots / F.col("members") if pass_index else F.col("first_lot")
    )
    is_pivot = F.when(needs_more_passes, is_sampled).otherwise(
        F.col("root") != F.col("largest")
    )
    return (
        randomized_postings.join(
            token_stats.filter("outsiders > 0 AND low_previous < high_previous"),
            "token",
        )
        .filter("reach >= least_size AND size <= most_reach")
        .select(
            *postings.columns,
            is_pivot.alias("is_pivot"),
            needs_more_passes.alias("more_passes"),
        )
    )


def _generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Generate pairs that pass the positional filter. Pairs that also share the previous token are handled there."""
    join_condition = F.expr(
        "a.token = b.token AND a.previous != b.previous AND a.root != b.root"
    )
    pairs = (
        postings.filter("is_pivot").alias("a").join(postings.alias("b"), join_condition)
    )
    candidate_pairs = pairs.filter(
        "a.size <= b.reach AND b.size <= a.reach AND (NOT b.is_pivot OR a.node < b.node)"
    )
    return candidate_pairs.select(
        F.col("a.node").alias("pivot"), F.col("b.node").alias("member")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Keep the pairs that pass every additional ordering's prefix filter and meet the similarity threshold."""
    # Pivots are a few hot keys, so join them first, while the rows are still narrow.
    joined_pairs = pairs.join(profiles.alias("a"), F.col("pivot") == F.col("a.node"))
    joined_pairs = joined_pairs.join(
        profiles.alias("b"), F.col("member") == F.col("b.node")
    )
    prefix_filters = (
        F.arrays_overlap(F.col("a.prefixes")[k], F.col("b.prefixes")[k])
        for k in range(join.extra_orders)
    )
    overlap = bind_once(
        F.sort_array(F.concat("a.tokens", "b.tokens")), _sum_duplicate_token_weights
    )
    is_similar = (100 + join.percent) * overlap >= join.percent * (
        F.col("a.size") + F.col("b.size")
    )
    return joined_pairs.filter(
        F.when(reduce(and_, prefix_filters, F.lit(True)), is_similar)
    ).select("pivot", "member")


def _sum_duplicate_token_weights(tokens: Column) -> Column:
    duplicates = F.filter(
        tokens, lambda entry, index: entry["token"] == F.get(tokens, index + 1)["token"]
    )
    return F.aggregate(
        duplicates, F.lit(0).cast("long"), lambda acc, entry: acc + entry["weight"]
    )


def _build_shingle_sets(join: JaccardJoin, texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - join.width + 1, words.counts > 0)
    text_indices, positions = enumerate_runs(shingle_counts)
    hashes = words.hashes(
        words.offsets[text_indices] + positions,
        np.minimum(words.counts, join.width)[text_indices],
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    )
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    """Return a (2, n) array holding the two 64-bit halves of each set's 128-bit digest."""
    return (
        np.frombuffer(
            b"".join(
                xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets
            ),
            "<i8",
        )
        .reshape(-1, 2)
        .T
    )


def _summarize_sets(join: JaccardJoin, texts: pa.Array) -> pa.StructArray:
    sets = _build_shingle_sets(join, texts)
    sizes, min_hashes = np.array(
        [(len(shingle_set), shingle_set[:1].sum()) for shingle_set in sets], np.int64
    ).T
    return make_struct_array(
        n_shingles=sizes,
        least=min_hashes,
        **dict(zip(_SET_KEY_COLUMNS, _compute_set_digests(sets))),
    )


def _compute_hash_prefixes(join: JaccardJoin, texts: pa.Array) -> pa.StructArray:
    sets = _build_shingle_sets(join, texts)
    prefixes = [
        shingle_set[
            : len(shingle_set) * (100 - join.percent) // 100
            + 1
            + len(shingle_set) // _PREFIX_SURPLUS
        ]
        for shingle_set in sets
    ]
    offsets = lengths_to_offsets([len(prefix) for prefix in prefixes])
    return make_struct_array(
        set_hash=_compute_set_digests(sets)[0],
        shingles=make_list_array(np.concatenate(prefixes), offsets),
    )


def _compute_shingle_classes(join: JaccardJoin, rows: pa.StructArray) -> pa.StructArray:
    """Return each set's size, its shingles' distinct set-membership digests, and the shingles first seen in it."""
    sets = _build_shingle_sets(join, rows.field("text"))
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    offsets = lengths_to_offsets(sizes)
    nodes = rows.field("node").to_numpy()
    node_hashes = np.array(
        [xxhash.xxh3_64_intdigest(node.tobytes()) for node in nodes], np.uint64
    ).view(np.int64)
    # The dictionary lists shingles in order of first occurrence.
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    class_digests = np.zeros(len(encoded.dictionary), np.int64)
    np.bitwise_xor.at(class_digests, shingle_ids, np.repeat(node_hashes, sizes))
    digests_per_set = [
        np.unique(digests)
        for digests in np.split(class_digests[shingle_ids], offsets[1:-1])
    ]
    shingles = make_struct_array(
        shingle=encoded.dictionary,
        part=class_digests,
        holders=np.bincount(shingle_ids).astype(np.int32),
    )
    return make_struct_array(
        size=sizes,
        parts=make_list_array(
            np.concatenate(digests_per_set),
            lengths_to_offsets([len(digests) for digests in digests_per_set]),
        ),
        shingles=make_list_array(
            shingles, np.append(0, np.maximum.accumulate(shingle_ids) + 1)[offsets]
        ),
    )
