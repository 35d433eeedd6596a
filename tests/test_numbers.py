"""Number-feed jobs against SQL statements of the same results."""

import pytest

from streamloom.jobs import numbers as J
from streamloom.operators.udfs import add, running_reduce
from tests.conftest import assert_same

CASES = [
    (J.number_doubled, J.NUMBER_DOUBLED_SQL),
    (J.number_even, J.NUMBER_EVEN_SQL),
    (J.number_expand_text, J.NUMBER_EXPAND_TEXT_SQL),
    (J.parity_running_sum, J.PARITY_RUNNING_SUM_SQL),
    (J.flatmap_range, J.FLATMAP_RANGE_SQL),
    (J.range_udtf, J.RANGE_UDTF_SQL),
    (J.tenfold_udf, J.TENFOLD_UDF_SQL),
    (J.tenfold_lifecycle, J.TENFOLD_LIFECYCLE_SQL),
    (J.source_running_reduce, J.SOURCE_RUNNING_REDUCE_SQL),
    (J.source_stats_mergeable, J.SOURCE_STATS_MERGEABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_expand_text_writes_three_files(spark, sf):
    import glob

    from streamloom.config import work_dir
    from streamloom.operators import projections as X
    from streamloom.sinks.text import write_lines
    from streamloom.sources.tables import read_table
    from pyspark.sql import functions as F

    out = work_dir(spark, "expand_text_files")
    expanded = X.pair_expand(read_table(spark, sf, "number_feed").select("n"), "n", "value")
    write_lines(expanded, F.col("value").cast("string"), out, 3)
    assert len(glob.glob(f"{out.replace('file:', '')}/part-*")) == 3


def test_running_reduce_keeps_large_totals_exact(spark):
    big = (1 << 53) + 1
    rows = spark.createDataFrame([("a", 1, big), ("a", 2, 0), ("a", 3, 2), ("b", 1, 7)], "k string, seq long, n long")
    got = {(r.k, r.seq): r.running_reduce for r in running_reduce(rows, "k", "seq", "n", add, chunk_rows=1).collect()}
    assert got == {("a", 1): big, ("a", 2): big, ("a", 3): big + 2, ("b", 1): 7}
