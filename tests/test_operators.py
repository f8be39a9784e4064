"""Compare operators with brute-force implementations under each partition layout for large tables."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantspark.operators.asof import asof_join
from plantspark.operators.dedup import deduplicate_by_timestamp
from plantspark.operators.intervals import match_overlaps
from plantspark.operators.quantiles import approximate_quantiles, exact_quantiles
from plantspark.operators.ranking import value_ranks
from plantspark.operators.timeline import (
    RunningMax,
    LastValue,
    RunningMin,
    Timeline,
    RunningSum,
)
from plantspark.operators.weibull import fit_weibull
from plantspark.session import MAX_BLOCK_ROWS
from tests.tables import at, column, rows, table

LAYOUTS = ["whole", "blocks", "ranges"]


def make_grouped_df(spark, groups):
    records = [
        (key, float(value)) for key, values in groups.items() for value in values
    ]
    return table(spark, "key string, value double", records)


def max_partition_rows(timeline):
    return (
        timeline.rows.groupBy(*timeline.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("descending", [False, True])
def test_scans_match_sequential_reference(sessions, layout, descending):
    rng = Random(1)
    minutes = sorted([100] * 100 + [rng.randrange(900) for _ in range(200)])
    values = [rng.choice([None, None, rng.randrange(-50, 50)]) for _ in minutes]
    records = [
        ("k", at(minute), n, value)
        for n, (minute, value) in enumerate(zip(minutes, values))
    ]
    df = table(
        sessions[layout],
        "key string, time timestamp_ntz, n bigint, value bigint",
        records,
    )

    timeline = Timeline.by_time(df, ["key"], ["time", "n"])
    scans = {
        "total": (RunningSum("value"), lambda a, b: a + b),
        "highest": (RunningMax("value"), max),
        "lowest": (RunningMin("value"), min),
        "previous": (LastValue("value", exclusive=True), lambda _, b: b),
    }
    scanned = (timeline.reversed() if descending else timeline).scan(
        {name: scan for name, (scan, _) in scans.items()}
    )
    result = scanned.result().orderBy("n", ascending=not descending).collect()

    for name, (scan, combine) in scans.items():
        expected = [None]
        for value in reversed(values) if descending else values:
            non_null = [v for v in (expected[-1], value) if v is not None]
            expected.append(
                list(accumulate(non_null, combine))[-1] if non_null else None
            )
        assert [row[name] for row in result] == (
            expected[:-1] if scan.exclusive else expected[1:]
        )


def test_partitions_respect_row_limit_with_skewed_timestamps(sessions):
    spark = sessions["ranges"]
    records = [("k", at(0 if n < 500 else n), n) for n in range(600)]
    df = table(spark, "key string, time timestamp_ntz, n bigint", records)

    timeline = Timeline.by_time(df, ["key"], ["time", "n"])
    assert max_partition_rows(timeline) <= MAX_BLOCK_ROWS.of(spark)
    deduplicated = deduplicate_by_timestamp(df, ["key"], "time", "n")
    assert column(deduplicated.result(), "n", "n") == [0, *range(500, 600)]


@pytest.mark.parametrize("layout", ["whole", "ranges"])
def test_asof_join_is_inclusive_backward_and_exclusive_forward(sessions, layout):
    spark = sessions[layout]
    points = table(
        spark,
        "n bigint, key string, time timestamp_ntz",
        [
            (0, "k", at(0)),
            (1, "k", at(5)),
            (2, "k", at(999)),
            (3, None, at(5)),
            (4, "k", None),
        ],
    )
    events = table(
        spark,
        "key string, at timestamp_ntz, seq bigint, label string",
        [
            ("k", at(5), 2, "wins"),
            ("k", at(5), 1, "loses"),
            ("k", at(300), 3, None),
            (None, at(0), 4, "x"),
        ],
    )
    join_args = (points, events, ["key"], "time", "at", {"found": "seq"}, "seq")
    assert column(asof_join(*join_args), "found", "n") == [None, 2, 3, None, None]
    assert column(asof_join(*join_args, ahead=True), "found", "n") == [
        2,
        3,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_overlap_counts_match_brute_force(sessions, layout):
    rng = Random(2)
    probes = [
        (n, s, s + rng.randint(1, 30))
        for n, s in enumerate(rng.choices(range(90), k=60))
    ]
    candidates = [
        (rng.choice(["b", "a", "B", None]), s, s + rng.randint(-6, 8))
        for s in rng.choices(range(60), k=80)
    ]

    def make_intervals_df(column_ddl, records):
        schema = f"key string, {column_ddl}, start timestamp_ntz, end timestamp_ntz"
        return table(
            sessions[layout], schema, [("k", x, at(s), at(e)) for x, s, e in records]
        )

    expected = []
    for n, start, end in probes:
        overlaps = sorted(
            (s, label is None, label)
            for label, s, e in candidates
            if s < end and e > start
        )
        expected.append(
            (n, len(overlaps), at(overlaps[0][0]), overlaps[0][2])
            if overlaps
            else (n, 0, None, None)
        )
    matches = match_overlaps(
        make_intervals_df("id bigint", probes),
        make_intervals_df("label string", candidates),
        ["key"],
    )
    assert rows(matches) == sorted(expected, key=repr)


@pytest.mark.parametrize("layout", ["whole", "ranges"])
def test_exact_quantiles_match_numpy(sessions, layout):
    rng = np.random.default_rng(3)
    groups = {
        "one": [7],
        "two": [-1, 1],
        "equal": [3.3] * 200,
        "signed": rng.normal(0, 1, 501),
        "wide": rng.lognormal(0, 50, 300),
        "narrow": 1e9 + rng.uniform(0, 1e-3, 400),
        "clusters": [
            *(1 + rng.uniform(0, 1e-7, 200)),
            *(2 + rng.uniform(0, 1e-7, 200)),
        ],
    }
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1}
    result = exact_quantiles(
        make_grouped_df(sessions[layout], groups), ["key"], probabilities
    ).collect()

    assert {row.key: row.value_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        expected = np.quantile(groups[row.key], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-15
        )


def test_approximate_quantiles_are_within_rank_error_tolerance(spark):
    size = 200_000
    ranks = spark.range(size, numPartitions=8).selectExpr(
        f"double(id * 7919 % {size}) AS x", "double(NULL) AS absent"
    )
    probabilities = {"p25": 0.25, "p99": 0.99}
    (row,) = approximate_quantiles(
        ranks, [], ["x", "absent"], "column", probabilities
    ).collect()
    assert (row.column, row.value_count) == ("x", size)
    assert [row.p25 / size, row.p99 / size] == pytest.approx([0.25, 0.99], abs=0.001)


def test_weibull_fits_maximise_the_likelihood(spark):
    rng = np.random.default_rng(5)
    fittable_groups = {
        "wearing": (12 * rng.weibull(3, 20_000), [5.0]),
        "infant": (2 * rng.weibull(0.4, 30), []),
        "still going": (np.array([1.0, 2.0, 3.0]), [500.0]),
        "clockwork": (np.array([100.0, 100.0, 100.001]), []),
    }
    degenerate_groups = {
        "few": ([1.0, 2.0], [3.0]),
        "equal": ([0.3, 0.1 + 0.2, 0.3], [9.0]),
    }
    records = [
        (key, float(duration), is_observed)
        for key, samples in (fittable_groups | degenerate_groups).items()
        for is_observed, durations in zip((True, False), samples)
        for duration in durations
    ]
    lifetimes = table(spark, "key string, duration double, observed boolean", records)
    fits = fit_weibull(lifetimes, ["key"]).collect()

    assert {fit.key for fit in fits} == set(fittable_groups)
    for fit in fits:
        observed, censored = fittable_groups[fit.key]
        logs = fit.shape * np.log(np.append(observed, censored) / fit.scale)
        # At the maximum, the log-likelihood gradient with respect to both scale and shape is 0.
        assert fit.lifetime_count == len(observed)
        assert np.exp(logs).sum() == pytest.approx(len(observed), rel=1e-6)
        gradient = (
            len(observed) + logs[: len(observed)].sum() - (logs * np.exp(logs)).sum()
        )
        assert gradient / len(observed) == pytest.approx(0, abs=1e-6)


def test_equal_values_share_a_rank(spark):
    df = make_grouped_df(spark, {"k": [-3, 0, 2.5, 2.5, 2.501, 900]})
    assert dict(value_ranks(df, "value").collect()) == {
        -3: 1,
        0: 2,
        2.5: 3,
        2.501: 5,
        900: 6,
    }
