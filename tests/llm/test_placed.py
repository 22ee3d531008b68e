"""Rows stored by key for several jobs: no job shuffles them again, and no table stays in the catalog."""

from pyspark.sql import functions as F

from starlens.llm.common import placed
from starlens.llm.language_model import score_documents


def test_grouping_moves_no_placed_row(spark):
    tables = len(spark.catalog.listTables())
    rows = placed(spark.range(100).withColumn("key", (F.col("id") % 7).cast("int")), "key")
    others = spark.range(7).select(F.col("id").cast("int").alias("key"))
    size = lambda rows, others: others.append_column("n", [[rows.num_rows]])
    met = rows.groupBy("key").cogroup(others.groupBy("key")).applyInArrow(size, "key int, n long")
    # Only the other side moves.
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in met.collect()} == {(k, 15 if k < 2 else 14) for k in range(7)}
    assert len(spark.catalog.listTables()) == tables


def test_missing_texts_and_repeated_ids_are_scored(spark):
    # Made-up texts: a repeated id, a missing text and a missing id.
    docs = spark.createDataFrame([(1, "one two one"), (1, "one two one"), (2, None), (None, "two")], "doc_id long, text string")
    scored = score_documents(docs, F.lit(False)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.train_tokens) for r in scored) == [(0, 2, 11), (1, 4, 11), (1, 4, 11), (2, 1, 11)]
