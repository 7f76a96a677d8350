"""Tables kept between the steps of a job."""

import pyarrow as pa
from pyspark.sql import functions as F

from trailmix.llm.tables import BATCH_SETTING, stored


def test_large_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    usual = spark.conf.get(BATCH_SETTING)
    rows = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("text "), 2000).alias("text"))
    got = stored(rows.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in got) == 3000
    assert max(r["size"] for r in got) < 5 << 20
    assert spark.conf.get(BATCH_SETTING) == usual
