"""The corpus pipeline on rows that the test makes up: odd ids, odd columns, and one of each thing to remove."""

from __future__ import annotations

import pytest

import corpus_pipeline
from marketframe.llm.tables import stored
from tests.llm.test_documents import prose

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, copies string, "
          "_start int, shard string, tags map<string,int>")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Clean prose, insults, near copies and benchmark passages; ids are null or repeated for some of each."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 40)
    texts = [(i, prose(i, 60)) for i in range(120)]
    # The insult is made up.
    texts += [(200 + i, f"{prose(300 + i, 30)} you zorgle {prose(500 + i, 9)}") for i in range(60)]
    near = prose(3, 60).split()
    near[30] = "changed"
    texts += [(300, " ".join(near)), (None, prose(4, 60)), (5, prose(601, 60)), (5, prose(5, 60)), (None, prose(602, 60))]
    texts += [(6, f"{prose(603, 20)} {item}"), (None, f"{item} {prose(604, 20)}"), (301, None), (302, ""), (302, ""), (303, prose(605, 30_000))]
    rows = [(i, t, None, "abc"[n % 3] if n % 7 else None, 0, 0.9, "many", n, "old", {"n": n}) for n, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 260)) for i in [*range(0, 120, 2), *range(200, 260, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_its_rows_and_leaves_all_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = {r._start: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
        rows = docs.collect()
        kept[name] = {r._start for r in rows}
        for row in rows:
            same = [c for c in whole[row._start].__fields__ if c != "shard"]
            assert all(row[c] == whole[row._start][c] for c in same)
    gone = [{(r.doc_id, r.text) for i, r in whole.items() if i in a - b} for a, b in zip([set(whole), *kept.values()], kept.values(), strict=False)]
    assert {i for i, _ in gone[0]} == set(range(200, 260))
    assert gone[1] <= {(300, whole[180].text), (3, whole[3].text), (4, whole[4].text), (None, whole[4].text), (5, whole[5].text), (302, "")}
    assert len(kept["toxicity"]) - len(kept["near duplicates"]) == 4
    assert gone[2] == {(6, whole[185].text), (None, whole[186].text)}
    assert {r.slot for r in rows if r.shard == rows[0].shard} == set(range(sum(r.shard == rows[0].shard for r in rows)))


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
