"""Doubles written with an exponent keep their value as plain digits."""

from strata.plans.profiling import export_inserts


def test_doubles_keep_their_value(spark):
    values = [1e-13, 1.25e27, -3.5e-8, 1e7, 123456789.125, 0.5, -2e300, 0.0]
    rows = export_inserts(spark.createDataFrame([(v,) for v in values], "v double"), "t").collect()
    texts = [r["statement"].split("'")[1] for r in rows]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts)
