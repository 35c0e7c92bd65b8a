"""Test merges with auto-broadcast disabled, where one hot key or duplicated row makes up a third of the table."""

from pathlib import Path

import pytest

from tests.skewed_data import scale_up_datasets
from tests.support import count_differing_rows, session_conf
from tillhouse.tables import duckdb_sql, queries


@pytest.mark.parametrize("skew", ["keys", "rows"])
def test_merge_of_skewed_receipts_matches_reference_sql(
    spark, sample_dir, tmp_path, skew
):
    skewed_dir = str(tmp_path / "skewed")
    output_dir = tmp_path / "result"
    scale_up_datasets(str(Path(sample_dir).with_name("sf0.001")), skewed_dir, 3, skew)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = queries.merge_composite_key(spark, skewed_dir)
    merged.write.parquet(str(output_dir))
    assert (
        count_differing_rows(
            output_dir, duckdb_sql.ITEMS_MERGED_ON_CUSTOMER_AND_TIME, skewed_dir
        )
        == 0
    )

    merged.limit(1).write.mode("append").parquet(str(output_dir))
    assert (
        count_differing_rows(
            output_dir, duckdb_sql.ITEMS_MERGED_ON_CUSTOMER_AND_TIME, skewed_dir
        )
        == 1
    )
