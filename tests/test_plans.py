import contextlib
import io

from tidemark.plans import nyc, sales, uk, zones

NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_point_in_zone_uses_equi_joins(spark, sf001):
    p = plan(zones.point_in_zone(spark, sf001))
    assert not any(k in p for k in NESTED + PYTHON)


def test_prefix_lookup_uses_equi_joins(spark, sf001):
    p = plan(uk.uk_chemical_month_spend(spark, sf001))
    assert not any(k in p for k in NESTED + PYTHON)


def test_trip_parse_has_no_python(spark, sf001):
    p = plan(nyc.nyc_trip_anomalies(spark, sf001))
    assert not any(k in p for k in NESTED + PYTHON)


def test_flagship_pushes_filter_and_prunes_columns(spark, sf001):
    p = plan(sales.run_worst_countries(spark, sf001))
    assert "PushedFilters: [IsNotNull(sales_date), GreaterThan(sales_date," in p
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "software_sales" in line]
    assert scan and "services_sales" not in scan[0]
