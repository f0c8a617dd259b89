"""Property tests: exact rounding, rate ranges and independence from partitioning."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hexgap.config import GapRules
from hexgap.functions.rounding import clamp_unit, round_ratio
from hexgap.operators import gap as gap_ops

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _half_away(q: Fraction, places: int) -> float:
    scaled = abs(q) * 10**places
    n = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    return (n if q >= 0 else -n) / 10**places


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40), st.integers(0, 6))
def test_round_ratio_matches_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio(F.col("n"), F.col("d"), places).alias("r"))
    for n, d, r in df.collect():
        assert r == _half_away(Fraction(n, d), places)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2000), st.integers(0, 2000)), min_size=1, max_size=40))
def test_clamped_unit_rate(spark, pairs):
    df = spark.createDataFrame(pairs, "d long, s long").select("d", "s", clamp_unit(F.col("d") - F.col("s"), F.col("d"), 4).alias("u"))
    for d, s, u in df.collect():
        if d == 0:
            assert u is None
        else:
            assert u == _half_away(min(max(Fraction(d - s, d), Fraction(0)), Fraction(1)), 4)


buckets = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 6), st.integers(0, 23), st.integers(0, 400), st.integers(0, 400)),
    min_size=1,
    max_size=60,
    unique_by=lambda t: t[:3],
)


@SETTINGS
@given(buckets)
def test_cell_marts_stay_in_range_and_ignore_partitioning(spark, rows):
    gap = spark.createDataFrame(rows, "h3_cell string, day_of_week int, hour_of_day int, demand_trips long, supply_trips long")
    rules = GapRules(min_demand=1)
    one = gap_ops.gap_cells(gap.coalesce(1), rules)
    many = gap_ops.gap_cells(gap.repartition(5, "hour_of_day"), rules)
    assert sorted(one.collect()) == sorted(many.collect())
    for r in one.collect():
        assert r.supply_demand_ratio >= 0 and 0 <= r.unmet_demand_rate <= 1 and r.oversupply_ratio >= 0
        expected = "UNDERSUPPLIED" if r.supply_demand_ratio < 0.9 else "OVERSUPPLIED" if r.supply_demand_ratio > 1.1 else "BALANCED"
        assert r.zone_status == expected
    totals = one.agg(F.sum("total_demand_trips"), F.sum("total_supply_trips")).first()
    kept = [t for t in rows if sum(x[3] for x in rows if x[0] == t[0]) >= 1]
    assert (totals[0] or 0) == sum(t[3] for t in kept) and (totals[1] or 0) == sum(t[4] for t in kept)
