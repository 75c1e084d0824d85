"""Keeping documents by their ids, with few and with many ids."""

import pytest

from rxflow.llm import similarity_join
from rxflow.llm.corpus import keep_rows


@pytest.mark.parametrize("max_rows", [1_000, 5])
def test_keeps_just_the_given_ids_and_repeated_rows(spark, max_rows):
    documents = spark.createDataFrame([*((k // 2, f"text {k}") for k in range(200)), (None, "no id")], "doc_id bigint, text string")
    kept = spark.createDataFrame([(k,) for k in range(0, 150, 3)] + [(None,), (3,)], "doc_id bigint")
    found = sorted(map(tuple, keep_rows(documents, kept, max_rows).collect()))
    assert found == sorted((k // 2, f"text {k}") for k in range(200) if k // 2 % 3 == 0)


def test_of_many_ids_only_unclear_ones_are_joined(spark, tmp_path):
    spark.range(2_000).selectExpr("id as doc_id", "repeat('text ', 20) as text").write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    kept = keep_rows(documents, documents.where("doc_id % 3 > 0"), max_rows=10)
    sure, unsure = kept._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")
    assert "Filter NOT coalesce((getbit" in sure and "getbit" in unsure
    assert kept.count() == 1_333


def test_links_are_the_same_with_many_ids(spark, monkeypatch):
    texts = [" ".join(f"w{k % 40}_{j}" for j in range(30)) + (" more" if k > 60 else "") for k in range(90)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    few = sorted(map(tuple, similarity_join.link_documents(documents).collect()))
    monkeypatch.setattr(similarity_join, "MAX_BROADCAST_ROWS", 3)
    assert sorted(map(tuple, similarity_join.link_documents(documents).collect())) == few
    assert {row[2] for row in few} == set(range(40))
