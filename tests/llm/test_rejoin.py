import pytest
from pyspark.sql import functions as F

from loadbay.llm.documents import ROW_KEY, join_decisions, row_key
from loadbay.llm.mixing import mix_sources, plan_mix, build_ramp_schedules
from loadbay.llm.sharding import assign_shards, write_shards
from loadbay.staging import stage
from tests.llm.corpus import make_document_rows, documents
from tests.support import assert_rows, get_physical_plan, rows, settings


def numbered_decisions(docs):
    return stage(
        docs.select(
            row_key(docs).alias(ROW_KEY), F.monotonically_increasing_id().alias("slot")
        )
    )


def test_join_skips_aggregation_when_ids_are_unique(spark, as_if_large):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "string(id) AS text", "'replaced' AS slot"
    )
    decisions = numbered_decisions(docs)
    joined = join_decisions(docs, decisions)
    assert "Aggregate" not in get_physical_plan(joined)
    assert_rows(
        joined,
        [
            (key, str(key), slot)
            for key, slot in rows(decisions.select(f"{ROW_KEY}.doc_id", "slot"))
        ],
    )


def test_skewed_join_matches_each_decision_once_and_balances_partitions(
    spark, as_if_large
):
    ids = spark.range(30_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    docs = ids.withColumn("text", F.hex("doc_id"))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = join_decisions(docs, numbered_decisions(docs))
        partition_sizes = [
            size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())
        ]
        assert (
            joined.columns == ["doc_id", "text", "slot"]
            and joined.select("slot").distinct().count() == 30_000
        )
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_plan_accepts_added_columns_and_rejects_changed_or_missing_documents(
    spark, tmp_path
):
    docs = documents(spark, make_document_rows([f"text {i}" for i in range(20)]))
    plan = stage(plan_mix(docs, build_ramp_schedules(docs)))
    placement = assign_shards(docs, ["source"], shards=1)
    with_extra_column = docs.select(F.lit(1).alias("added"), *reversed(docs.columns))
    assert_rows(
        mix_sources(with_extra_column, plan).select("doc_id", "added"),
        [(i, 1) for i in range(20)],
    )
    with pytest.raises(ValueError, match="lack: n_chars"):
        mix_sources(docs.drop("n_chars"), plan)
    with pytest.raises(Exception, match="changed or is gone"):
        write_shards(
            docs.replace("text 7", "edited"), placement, str(tmp_path / "shards")
        )
    assert not (tmp_path / "shards" / "_SUCCESS").exists()
    for modified_docs in (
        docs.replace("text 7", "edited"),
        docs.filter("doc_id <> 7"),
        docs.filter("doc_id < 0"),
    ):
        with pytest.raises(Exception, match="changed or is gone"):
            mix_sources(modified_docs, plan).collect()
