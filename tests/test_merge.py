from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import reduce
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import HistorySpec
from everwas import columns as c
from everwas.operators import audit, merge
from everwas.operators.arrivals import latest_per_key, rank_arrivals
from everwas.operators.collation import merge_collated
from everwas.plans.skew import HotKeys
from tests.building import ITEM, NOW, batch, deleted, history, run_at, to_shorthand
from tests.comparing import to_multiset

RUN = run_at()

# key: (initial history, incoming rows, is deleted, expected history, expected audit labels)
CASES = {
    0: ("1@1", "", False, "1@1", []),
    1: ("[1@1] 2@3", "", False, "[1@1] 2@3", []),
    2: ("", "1@4", False, "1@4", [c.NEW_ROW]),
    3: ("1@1", "2@4", False, "[1@1] 2@4", [c.NEW_ROW]),
    4: ("1@1", "1@4", False, "1@1", [c.NO_CHANGE]),
    5: ("3@3", "2@2", False, "3@3", [c.NO_CHANGE]),
    6: ("1@3", "2@3", False, "1@3", [c.NO_CHANGE]),
    7: ("1@1", "2@4 3@5", False, "[1@1] 3@5", [c.NEW_ROW, c.DUPLICATE]),
    8: ("", "1@4 2@5", False, "2@5", [c.NEW_ROW, c.DUPLICATE]),
    9: ("1@1", "", True, "[1@1]x", []),
    10: ("[1@1] 2@3", "", True, "[1@1] [2@3]x", []),
    11: ("1@1", "2@4 2@4", True, "[1@1]x", [c.DELETED_ROW, c.DUPLICATE]),
    12: ("", "1@4", True, "", [c.DELETED_ROW]),
    13: ("1@1", "", True, "[1@1]x", []),
    (13, "west"): ("1@1", "2@4", False, "[1@1] 2@4", [c.NEW_ROW]),
    14: ("[1@1]x", "2@4", True, "[1@1]x", [c.DELETED_ROW]),
    15: ("[1@1]x", "2@4", False, "[1@1]x 2@4", [c.NEW_ROW]),
    16: ("3@3", "2@2 4@5", False, "[3@3] 4@5", [c.NEW_ROW, c.DUPLICATE]),
    17: ("", "1@4 2@4", False, "2@4", [c.NEW_ROW, c.DUPLICATE]),
    # The remaining cases would fail load validation.
    18: ("[1@1] 2@3", "1@4", False, "[1@1] [2@3]", []),
    19: ("1@1", "2@4 1@5", False, "[1@1]", [c.DUPLICATE]),
    20: ("[1@1]x", "1@4", False, "[1@1]x", []),
    21: ("1@1", "-@4", False, "1@1 -@4", [c.NEW_ROW, c.NO_CHANGE]),
    22: ("1@1", "2@-", False, "1@1 2@-", [c.NEW_ROW, c.NO_CHANGE]),
    23: (
        "1@1",
        "-@6 1@5 2@4",
        False,
        "[1@1] -@6",
        [c.NEW_ROW, c.DUPLICATE, c.DUPLICATE],
    ),
    None: ("", "1@4", True, "1@4", []),
}


def build_merge_inputs(spark, cases=CASES):
    deleted_keys = [key for key, case in cases.items() if case[2]]
    return (
        history(spark, {key: case[0] for key, case in cases.items()}),
        batch(spark, {key: case[1] for key, case in cases.items()}),
        deleted(spark, *deleted_keys, *deleted_keys),
    )


def test_merge_produces_expected_history(session):
    merged_df = merge.merge_history(*build_merge_inputs(session), ITEM, RUN)
    assert to_shorthand(merged_df) == {
        key: case[3] for key, case in CASES.items() if case[3]
    }


def test_audit_produces_expected_labels_and_counts(spark):
    history_df, batch_df, deletes_df = build_merge_inputs(spark)
    candidate_df = merge.merge_history(history_df, batch_df, deletes_df, ITEM, RUN)
    labelled_rows = audit.classify_arrivals(
        batch_df, candidate_df, deletes_df, ITEM, RUN
    ).collect()
    actual = Counter(
        (row.id if row[c.ENVIRONMENT] == "east" else (13, "west"), row[c.COUNT_LABEL])
        for row in labelled_rows
    )
    assert actual == Counter(
        (key, label) for key, case in CASES.items() for label in case[4]
    )

    counts = audit.count_load(batch_df, candidate_df, deletes_df, ITEM, RUN).collect()
    assert {
        (row.dest_file_name, row.environment_name, row[c.COUNT_LABEL]): row.total_rows
        for row in counts
    } == Counter(
        (row[c.FILE_NAME], row[c.ENVIRONMENT], row[c.COUNT_LABEL])
        for row in labelled_rows
    )
    assert {(row.batch_id, *row[-3:]) for row in counts} == {
        (RUN.batch_id, NOW, "run", "parent")
    }


def test_sets_control_columns_on_opened_and_closed_versions(spark):
    changes_df = merge.merge_change_set(
        *build_merge_inputs(spark, {key: CASES[key] for key in (3, 9)}), ITEM, RUN
    )
    start = NOW.replace(day=1)
    end = NOW - timedelta(microseconds=4320)
    assert set(to_multiset(changes_df.select(*c.CONTROL_COLUMNS))) == {
        (NOW, c.OPEN_END, 1, 0, NOW, "extract-4", NOW, "CTAS Insert"),
        (start, end, 0, 0, start, "earlier", NOW, "CTAS Update"),
        (start, end, 0, 1, start, "earlier", NOW, "CTAS Delete"),
    }


def compute_expected_merge(versions: list, arrivals: list, is_deleted: bool) -> str:
    """Compute the expected history for one key by comparing every arrival with every version. 0 represents null."""

    def format_version(token, time):
        return f"{token or '-'}@{time or '-'}"

    merged = []
    for token, time, is_current in versions:
        is_changed = (
            token
            and time
            and any(
                other_token and other_token != token and other_time > time
                for other_token, other_time in arrivals
            )
        )
        is_closed = not is_current or is_deleted or is_changed
        merged.append(
            f"[{format_version(token, time)}]" + "x" * (is_current and is_deleted)
            if is_closed
            else format_version(token, time)
        )
    if arrivals and not is_deleted:
        time, token = max((time, token) for token, time in arrivals)
        if not any(
            token and token == other_token or time and time <= other_time
            for other_token, other_time, _ in versions
        ):
            merged.append(format_version(token, time))
    return " ".join(merged)


def test_merge_matches_reference_for_all_small_inputs(spark):
    values = list(product(range(3), (0, 2, 3, 4)))
    histories = [
        [],
        [(1, 3, False)],
        [(0, 2, True)],
        [(1, 0, True)],
        [(1, 2, True)],
        [(2, 1, False), (1, 2, True)],
    ]
    batches = [
        rows
        for size in range(4)
        for rows in combinations_with_replacement(values, size)
    ]
    combinations = dict(enumerate(product(histories, batches, (False, True))))
    cases = {
        key: (
            compute_expected_merge(versions, [], False),
            " ".join(compute_expected_merge([], [row], False) for row in arrivals),
            is_deleted,
        )
        for key, (versions, arrivals, is_deleted) in combinations.items()
    }
    history_df, batch_df, deletes_df = build_merge_inputs(spark, cases)
    merged_df = merge.merge_history(history_df, batch_df, deletes_df, ITEM, RUN)
    assert to_shorthand(merged_df) == {
        key: expected
        for key, case in combinations.items()
        if (expected := compute_expected_merge(*case))
    }

    branches = [
        merge.carry_closed(history_df),
        merge.carry_current(history_df, batch_df, deletes_df, ITEM),
        merge.open_versions(history_df, batch_df, deletes_df, ITEM, RUN),
        merge.close_updated(history_df, batch_df, deletes_df, ITEM, RUN),
        merge.close_deleted(history_df, deletes_df, ITEM, RUN),
    ]
    assert to_multiset(reduce(DataFrame.union, branches)) == to_multiset(merged_df)


@pytest.mark.parametrize(
    ("landed", "opens"), [("7@31", False), ("99@30", False), ("99@31", True)]
)
def test_hot_key_opens_version_only_for_new_token_in_later_file(
    strained, landed, opens
):
    history_df = history(strained, {1: " ".join(f"[{n}@{n}]" for n in range(1, 31))})
    assert HotKeys.find(history_df, ITEM.key)
    assert (
        merge.open_versions(
            history_df, batch(strained, {1: landed}), None, ITEM, RUN
        ).count()
        == opens
    )


def test_version_with_null_current_flag_is_dropped_by_merge_but_kept_by_apply_deletes(
    spark,
):
    history_df = history(spark, {1: "1@1"}).withColumn(
        c.IS_CURRENT, F.lit(None).cast("int")
    )
    assert to_shorthand(
        merge.merge_history(history_df, batch(spark, {2: "1@4"}), None, ITEM, RUN)
    ) == {2: "1@4"}
    assert to_multiset(
        merge.apply_deletes(history_df, deleted(spark, 1), ITEM, RUN)
    ) == to_multiset(history_df)


def test_zero_close_gap_produces_contiguous_versions(spark):
    spec = replace(ITEM, close_gap=timedelta(0))
    merged_df = merge.merge_history(
        history(spark, {1: "1@1"}), batch(spark, {1: "2@4"}), None, spec, RUN
    )
    old, new = merged_df.orderBy("ts").collect()
    assert old[c.VALID_TO] == new[c.VALID_FROM]


def test_partially_matching_composite_keys_are_separate_records(spark):
    spec = HistorySpec("item", ["id", "name"])
    assert (
        merge.merge_history(
            history(spark, {}), batch(spark, {1: "1@4 2@5"}), None, spec, RUN
        ).count()
        == 2
    )


def test_numeric_delete_keys_match_string_keys(spark):
    def with_string_ids(df):
        return df.withColumn("id", F.expr("IF(id = 1, '1', 'EQ-2')"))

    history_df = with_string_ids(history(spark, {1: "1@1", 2: "1@1"}))
    batch_df = with_string_ids(batch(spark, {1: "2@4", 2: "2@4"}))
    merged_df = merge.merge_history(history_df, batch_df, deleted(spark, 1), ITEM, RUN)
    assert to_shorthand(merged_df) == {"1": "[1@1]x", "EQ-2": "[1@1] 2@4"}
    counts_df = audit.count_load(batch_df, merged_df, deleted(spark, 1), ITEM, RUN)
    assert to_multiset(counts_df.select(c.COUNT_LABEL)) == {
        (c.NEW_ROW,): 1,
        (c.DELETED_ROW,): 1,
    }


def test_nested_payloads_are_preserved_and_break_ties(session):
    def with_nested_payload(df, size):
        return df.withColumn(
            "name",
            F.expr(
                f"struct(map('size', {size}) AS tags, array(0.5F, NULL) AS weights)"
            ),
        )

    batch_df = with_nested_payload(batch(session, {1: "2@4 " * 20}), 1).union(
        with_nested_payload(batch(session, {1: "2@4"}), 2)
    )
    merged_df = merge.merge_history(
        with_nested_payload(history(session, {1: "1@1"}), 0), batch_df, None, ITEM, RUN
    )
    assert [tuple(row.name) for row in merged_df.orderBy("ts").collect()] == [
        ({"size": n}, [0.5, None]) for n in (0, 2)
    ]
    assert rank_arrivals(batch_df, ITEM).filter(
        "key_sequence_num = 1"
    ).first().name.tags == {"size": 2}


def test_latest_per_key_is_deterministic_across_partition_counts(spark):
    batch_df = batch(spark, {1: "1@4 2@4"}).withColumn(
        "name", F.explode(F.lit(["a", "c", "b"]))
    )
    latest_rows = [
        latest_per_key(batch_df.repartition(num_partitions), ITEM).first()
        for num_partitions in (1, 2, 5)
    ]
    assert {(row.ts, row.name) for row in latest_rows} == {(2, "c")}


def test_only_collated_merge_ignores_key_case_and_trailing_spaces(spark):
    history_df = history(spark, {1: "1@1", 2: "1@1"})
    batch_df = batch(spark, {(1, "East "): "2@4", (1, " east"): "3@5"})
    deletes_df = deleted(spark, (2, "EAST"))
    new_versions = {(1, "East "): "2@4", (1, " east"): "3@5"}
    assert to_shorthand(
        merge.merge_history(history_df, batch_df, deletes_df, ITEM, RUN)
    ) == {1: "1@1", 2: "1@1", **new_versions}
    collated_df = merge_collated(history_df, batch_df, deletes_df, ITEM, RUN)
    assert to_shorthand(collated_df) == {1: "[1@1]", 2: "[1@1]x", **new_versions}
    assert collated_df.dtypes == history_df.dtypes


def test_merge_respects_spark_collation_on_key_columns(session):
    def with_collation(df):
        return df.withColumn(
            c.ENVIRONMENT, F.col(c.ENVIRONMENT).cast("string collate UTF8_LCASE_RTRIM")
        )

    history_df = history(session, {1: "1@1", 2: "1@1"})
    batch_df = batch(session, {(1, "East "): "2@4"})
    merged_df = merge.merge_history(
        with_collation(history_df),
        with_collation(batch_df),
        deleted(session, (2, "EAST")),
        ITEM,
        RUN,
    )
    assert to_shorthand(merged_df) == {1: "[1@1]", 2: "[1@1]x", (1, "East "): "2@4"}
