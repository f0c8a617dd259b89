"""Road and serving reports against direct computations over the serving rows."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from hexgap.operators import roads
from hexgap.operators import spatial
from hexgap.plans import streets


@pytest.fixture(scope="module")
def served(spark, data_root):
    return streets.serving_cells(spark, f"{data_root}/sf0.1")


def _half_up(x, places):
    return float(Decimal(str(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_stats_verdict_and_distribution(served):
    rows = served.collect()
    by = {}
    for r in rows:
        by.setdefault(r.zone_status, []).append(r.road_segment_count)
    stats = {r.zone_status: r for r in roads.road_stats_by_status(served).collect()}
    for status, xs in by.items():
        mean = Decimal(sum(xs)) / Decimal(len(xs))
        assert stats[status].zone_count == len(xs)
        assert stats[status].avg_road_segments == float(mean.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert (stats[status].min_segments, stats[status].max_segments) == (min(xs), max(xs))
    v = roads.road_access_verdict(served).first()
    under = np.mean(by["UNDERSUPPLIED"]) if "UNDERSUPPLIED" in by else 0.0
    over = np.mean(by["OVERSUPPLIED"]) if "OVERSUPPLIED" in by else 0.0
    assert v.avg_under == pytest.approx(under) and v.avg_over == pytest.approx(over)
    assert v.verdict == ("comparable" if under >= 0.8 * over else "lower")
    for d in roads.road_distribution(served).collect():
        xs = np.array(sorted(by[d.zone_status]), dtype=float)
        q1, med, q3 = np.percentile(xs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert (d.n, d.q1, d.median, d.q3) == (len(xs), pytest.approx(q1), pytest.approx(med), pytest.approx(q3))
        assert d.lower_whisker == xs[xs >= lo].min() and d.upper_whisker == xs[xs <= hi].max()
        assert d.outliers == int(((xs < lo) | (xs > hi)).sum())


def test_formatted_tables(spark, served, data_root):
    rows = {r.h3_cell: r for r in served.collect()}
    detail = roads.zone_detail(served).collect()
    assert [r.h3_cell for r in detail] == [c for c, _ in sorted(((c, r) for c, r in rows.items()), key=lambda t: (-t[1].estimated_revenue_loss_usd, t[0]))]
    for d in detail:
        r = rows[d.h3_cell]
        assert d.sd_ratio == f"{Decimal(str(r.supply_demand_ratio)).quantize(Decimal('0.01'), rounding=ROUND_HALF_UP)}"
        assert d.unmet_rate == f"{(Decimal(str(r.unmet_demand_rate)) * 100).quantize(Decimal('0.1'), rounding=ROUND_HALF_UP)}%"
        assert d.revenue_loss == "$" + f"{int(Decimal(str(r.estimated_revenue_loss_usd)).quantize(Decimal('1'), rounding=ROUND_HALF_UP)):,}"
    only = roads.zone_detail(served, ["UNDERSUPPLIED"], detail[0].borough).collect()
    assert all(r.status == "UNDERSUPPLIED" and r.borough == detail[0].borough for r in only)
    polys = spatial.cell_polygons(spark.read.parquet(f"{data_root}/sf0.1/hex_cells.parquet"))
    colours = {"UNDERSUPPLIED": [220, 30, 30, 200], "BALANCED": [234, 179, 8, 160], "OVERSUPPLIED": [30, 120, 220, 100]}
    for f in roads.export_cell_features(served, polys).collect():
        assert f.fill_color == colours.get(f.status, [128, 128, 128, 100]) and len(f.boundary) == 7
        assert f.zone == (rows[f.h3_cell].zone_name or "Unknown")
    report = roads.undersupplied_report(served).collect()
    for r in report:
        src = rows[r.h3_cell]
        assert r.loss_m == _half_up(Decimal(str(src.estimated_revenue_loss_usd)) / Decimal(1_000_000), 2)
        assert r.unmet_pct == _half_up(Decimal(str(src.unmet_demand_rate)) * 100, 1)
