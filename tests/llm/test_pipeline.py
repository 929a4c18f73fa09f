"""The corpus pipeline's stages on small tables, and a whole run."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use for columns of their own, beside a name with a dot.
CLASHING = ["secrets", "candidates", "score", "rejected", "n_words", "failed_rules", "row_key", "class_id", "document", "a.b"]
SPOKEN = "river house green winter market town bread paper people field stone water morning road garden window".split()


def story(seed, count=60):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(SPOKEN, k=2)) for _ in range(count))


def table(spark, texts):
    """Documents with every clashing column, each holding its own name."""
    docs = spark.createDataFrame([(n, text, "en", len(text or "")) for n, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_chars long")
    return docs.select("*", *[F.lit(name).alias(name) for name in CLASHING])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # The last document holds a made-up password.
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [*map(story, range(12)), story(3), f"{story(4)} end", None, "", "12 34", "too short", f"{story(20)} password=hunter2hunter2"]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_one_document_of_each_class_stays_whatever_the_ids(spark):
    story, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(None, story), (None, f"{story} end"), (None, other), (7, third), (7, third), (7, "an unlike text under the same id"), (8, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) <= set(rows)
    assert {text.split()[0] for _, text in kept} == {"a0", "b0", "c0", "an"}


@pytest.mark.parametrize("stage, kept", [
    (corpus_pipeline.keep_known_languages, [0, 1, 2, 5]),
    (corpus_pipeline.keep_good_quality, [0, 1, 2, 5]),
    (corpus_pipeline.keep_one_of_each_class, [0, 2, 3, 5]),
    (corpus_pipeline.mask_secrets, [0, 1, 2, 3, 4, 5]),
])
def test_stages_keep_all_columns_of_odd_rows(spark, data_dir, stage, kept):
    # Made-up password; documents 0 and 1 are equal, 3 and 4 hold nothing, 5 is very long.
    texts = [story(1), story(1), f"{story(2)} password=hunter2hunter2", None, "", " ".join(f"{story(n, 5)} {n}." for n in range(20_000))]
    docs = table(spark, texts)
    rows = stage(spark, docs, data_dir).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == kept and rows[0].asDict().keys() == dict.fromkeys(docs.columns).keys()
    assert all(r[name] == name for r in rows for name in CLASHING)
    masked = stage is corpus_pipeline.mask_secrets
    assert all(r["text"] == (texts[r["doc_id"]] if r["doc_id"] != 2 or not masked else f"{story(2)} [secret]") for r in rows)
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_whole_run_packs_what_every_stage_kept(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in rows} == {*range(12), 18}
    assert all(sum(r["length"] for r in rows if r["doc_id"] == n) == next(r["doc_tokens"] for r in rows if r["doc_id"] == n) for n in range(12))
