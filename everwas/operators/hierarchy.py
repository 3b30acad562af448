"""Parent-child hierarchies within a history, such as accounts that own accounts.

Both traversals double the path length in each iteration, so a hierarchy a thousand levels deep takes
about ten iterations. Each iteration is checkpointed, and the joins handle skew from shared ancestors.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import truncate_to_month
from everwas.functions.values import total
from everwas.operators.snapshots import get_versions_as_of
from everwas.plans.intervals import overlap_join
from everwas.plans.scratch import checkpoint_to_parquet
from everwas.plans.skew import skew_join
from everwas.spec import HistorySpec


def flatten_hierarchy(
    history: DataFrame, spec: HistorySpec, parent_col: str, as_of: datetime
) -> DataFrame:
    """Return each record valid at `as_of` with its topmost ancestor, `depth` and `chain_state`.

    A chain is `rooted` if it ends at a record without a parent and `broken` if it ends at one whose
    parent was not valid at that time. A chain that reaches a `cycle` has a null ancestor and depth.
    """
    (id_col,) = spec.primary_key
    paths = checkpoint_to_parquet(
        get_versions_as_of(history, spec, as_of).select(
            *spec.key,
            F.when(F.isnull(parent_col), "rooted").alias("chain_state"),
            F.col(id_col).alias("_top"),
            F.lit(0).cast("long").alias("depth"),
            F.col(parent_col).alias("_next"),
        )
    )
    resolved = paths.filter("chain_state IS NOT NULL")
    pending = paths.filter("chain_state IS NULL")
    pending_count = pending.count()
    previous_count = None
    # Each iteration resolves at least one path if any can be resolved. Once progress stops, the rest lead into cycles.
    while pending_count not in (0, previous_count):
        ancestor_paths = resolved.unionByName(pending).select(
            F.col(id_col).alias("_next"),
            c.ENVIRONMENT,
            F.struct("chain_state", "_top", "depth", "_next").alias("_on"),
        )
        paths = checkpoint_to_parquet(
            skew_join(pending, ancestor_paths, ["_next", c.ENVIRONMENT]).select(
                *spec.key,
                F.when(F.isnull("_on"), "broken")
                .otherwise(F.col("_on.chain_state"))
                .alias("chain_state"),
                F.coalesce("_on._top", "_top").alias("_top"),
                F.expr("depth + coalesce(_on.depth + 1, 0) AS depth"),
                F.col("_on._next").alias("_next"),
            )
        )
        resolved = resolved.unionByName(paths.filter("chain_state IS NOT NULL"))
        pending = paths.filter("chain_state IS NULL")
        pending_count, previous_count = pending.count(), pending_count
    cycles = pending.select(*spec.key, F.lit("cycle").alias("chain_state"))
    return resolved.unionByName(cycles, allowMissingColumns=True).select(
        *spec.key,
        "chain_state",
        F.col("_top").alias(f"top_{id_col}"),
        F.col("depth").cast("int"),
    )


def build_hierarchy_bridge(
    history: DataFrame, spec: HistorySpec, parent_col: str
) -> DataFrame:
    """Build a bridge table linking each record to itself and each ancestor, per validity period of the path.

    Joining facts to it by record and time rolls them up by the hierarchy in effect at that time.
    A path stops before it would visit a record twice.
    """
    (id_col,) = spec.primary_key
    interval_cols = ("valid_from_dt", "valid_to_dt")
    paths = longest_paths = history.filter(
        F.col(c.VALID_FROM) <= F.col(c.VALID_TO)
    ).select(
        c.ENVIRONMENT,
        F.array(id_col).alias("_path"),
        F.col(parent_col).alias("_next"),
        F.col(c.VALID_FROM).alias("valid_from_dt"),
        F.col(c.VALID_TO).alias("valid_to_dt"),
    )
    # Invariant: `paths` contains all paths of up to `max_length` versions. Any longer path of up to twice
    # that length splits uniquely into a prefix from `paths` and a suffix from `longest_paths`.
    max_length = 1
    while not longest_paths.isEmpty():
        suffixes = longest_paths.selectExpr(
            c.ENVIRONMENT,
            "_path[0] AS _next",
            "_path AS _tail",
            "_next AS _beyond",
            "valid_from_dt AS _tail_from",
            "valid_to_dt AS _tail_to",
        )
        extended_paths = checkpoint_to_parquet(
            overlap_join(
                paths,
                suffixes,
                ["_next", c.ENVIRONMENT],
                interval_cols,
                ("_tail_from", "_tail_to"),
            )
            .filter(~F.arrays_overlap("_path", "_tail"))
            .selectExpr(
                c.ENVIRONMENT,
                "concat(_path, _tail) AS _path",
                "_beyond AS _next",
                "greatest(valid_from_dt, _tail_from) AS valid_from_dt",
                "least(valid_to_dt, _tail_to) AS valid_to_dt",
            )
        )
        max_length *= 2
        paths = paths.unionByName(extended_paths)
        longest_paths = extended_paths.filter(F.size("_path") == max_length)
    return paths.select(
        F.element_at("_path", 1).alias(id_col),
        c.ENVIRONMENT,
        F.element_at("_path", -1).alias("ancestor_key"),
        (F.size("_path") - 1).alias("depth"),
        *interval_cols,
    )


def roll_up_facts(
    facts: DataFrame,
    time_col: str,
    measures: Sequence[str],
    bridge: DataFrame,
    spec: HistorySpec,
) -> DataFrame:
    """Count facts and sum measures per ancestor and month, covering its own facts and its descendants'.

    Each fact counts toward its record's ancestors as of `time_col`, according to `build_hierarchy_bridge`.
    """
    projected_facts = facts.select(*spec.key, time_col, *measures)
    return (
        overlap_join(
            projected_facts,
            bridge,
            spec.key,
            (time_col, time_col),
            ("valid_from_dt", "valid_to_dt"),
        )
        .groupBy(
            "ancestor_key", c.ENVIRONMENT, truncate_to_month(time_col).alias("month")
        )
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("depth") == 0).alias("own_facts"),
            *[total(name).alias(name) for name in measures],
        )
    )
