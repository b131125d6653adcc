"""Tests for filtering documents by their keep/drop verdicts."""

from collections import Counter

from ratewright.llm.corpus import ROW_KEY, filter_by_verdicts
from tests.helpers import collect_rows, settings


def test_skewed_key_is_spread_across_partitions_or_deduplicated(spark):
    docs_df = spark.range(0, 9000, 1, 30).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'text' AS text"
    )
    verdicts_df = docs_df.selectExpr(ROW_KEY, "NOT doc_id % 3 <=> 1 AS kept")
    shuffle_join_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_join_settings):
        filtered_rows = collect_rows(
            filter_by_verdicts(docs_df, verdicts_df).selectExpr(
                "doc_id", "spark_partition_id() AS task"
            )
        )
        distinct_rows = collect_rows(
            filter_by_verdicts(docs_df, verdicts_df, once=True)
        )
    assert Counter(row["doc_id"] for row in filtered_rows) == Counter(
        [*range(2, 9000, 3), *[None] * 3000]
    )
    assert (
        max(
            Counter(
                row["task"] for row in filtered_rows if row["doc_id"] is None
            ).values()
        )
        < 1500
    )
    assert Counter(row["doc_id"] for row in distinct_rows) == Counter(
        [*range(2, 9000, 3), None]
    )
