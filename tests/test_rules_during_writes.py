"""Data tests counted while a table is written."""

import pytest

from tickloom.operators.quality import Rule, rule_report, watch_rows

RULES = [Rule("t", "not_null", ["k"]), Rule("t", "unique", ["k"]), Rule("t", "not_null", ["v"]),
         Rule("t", "range", ["v"], low=0, high=100)]
ROWS = [("a", 1), ("a", None), (None, 101), (None, None), ("b", None), ("c", -1), ("d", 100)]


@pytest.mark.parametrize("rows", [ROWS, [], [("a", 5)] * 3])
def test_counts_equal_those_of_a_scan(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "k string, v int").repartition(3)
    watched, seen = watch_rows(table, RULES)
    watched.write.parquet(str(tmp_path / "t"))
    written = spark.read.parquet(str(tmp_path / "t"))
    scanned = {(r.rule, r.column_name): r.failures for r in rule_report(written, RULES).collect()}
    assert seen.get == {"rows": len(rows), "rule_0": scanned["not_null", "k"], "rule_1": scanned["not_null", "v"],
                        "rule_2": scanned["range", "v"]}
    if rows is ROWS:
        assert list(seen.get.values()) == [7, 2, 3, 2]
