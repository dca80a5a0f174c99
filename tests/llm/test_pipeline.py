"""The corpus pipeline's stages on small tables. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from idrecon.llm.toxicity import learn_toxicity, toxicity

SCHEMA = "doc_id long, text string, source string, label int, item_id long, words array<string>"
LABELS = "doc_id long, toxic int"
CLEAN, TOXIC = range(600), range(1000, 1300)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeoinrst", k=draw.randint(2, 9))) for _ in range(words))


def row(i: int, text: str | None) -> tuple:
    # Extra columns have names that the stages use themselves.
    return (i, text, f"s{i % 3}" if i % 10 else None, i, -i, ["kept"])


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """(all stages by name, a folder with labels and benchmark, documents)"""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [row(i, prose(i, 70)) for i in CLEAN] + [
        row(i, f"{prose(i, 30)} you grubnax {prose(-i, 10)} vile zorkle {prose(i + 5000, 20)}") for i in TOXIC]
    rows += [row(2000, None), row(2001, ""), row(2002, prose(7, 20000)), row(2003, prose(5, 70)), row(2004, prose(6, 70)),
             row(2005, f"{prose(8001, 40)} {prose(9000, 25)} {prose(8002, 40)}")]
    spark.createDataFrame([(i, int(i in TOXIC)) for i in (*CLEAN, *TOXIC)] + [(None, 1), (1, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(9000, 25)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return dict(pipeline.STAGES), folder, spark.createDataFrame(rows, SCHEMA)


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_takes_what_it_should(spark, stages):
    stage, folder, docs = stages
    kept = stage["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns
    left = set(ids(kept))
    assert len(left & set(TOXIC)) < 0.1 * len(TOXIC) and len(left & set(CLEAN)) > 0.97 * len(CLEAN)
    kept = stage["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    # Of two equal texts, and of the missing and the empty one, the first stays.
    assert set(ids(docs)) - set(ids(kept)) == {2001, 2003, 2004}
    kept = stage["benchmark leaks"](spark, docs, folder)
    assert kept.columns == docs.columns and set(ids(docs)) - set(ids(kept)) == {2005}
    mixed = stage["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns and max(map(ids(mixed).count, (0, 5, 2002))) <= 2
    assert all(r.words == ["kept"] and r.item_id == -r.doc_id for r in mixed.collect())
    assert ids(stage["token files"](spark, docs, folder)) == ids(docs)


def test_stages_take_empty_tables(spark, stages, scratch):
    stage, _, docs = stages
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, function in stage.items():
        assert function(spark, docs.limit(0), scratch).count() == 0, name
    some = docs.where("doc_id < 20")
    for name in ("toxicity", "benchmark leaks"):  # nothing to learn from or to search for
        assert stage[name](spark, some, scratch).count() == 20, name


def test_toxicity_scores_every_row(spark, stages):
    _, folder, docs = stages
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    twice = docs.where("doc_id >= 2000").unionByName(docs.where("doc_id >= 2000"))
    scores = [r.score for r in twice.select(toxicity(model, twice["text"]).alias("score")).collect()]
    assert len(scores) == 12 and all(0 <= score <= 1 for score in scores)
