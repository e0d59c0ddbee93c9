"""The whole pipeline on a few made-up documents whose fate is known, odd rows and clashing columns among them."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from civicqa.llm import byte_bpe


def test_stages_keep_what_the_operators_keep_one_by_one(spark, scratch_dir):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(500)]
    salad = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item = "Ann has 12 apples in a box and gives 5 of them to her brother before lunch. How many apples does Ann have left in the box now?"
    copied = salad(60)
    docs = [(i, salad(40)) for i in range(60)]
    docs += [(100, copied), (101, copied), (102, copied + " end"), (103, f"{salad(5)} {item} {salad(5)}"), (104, "write to ann@example.com today"), (105, ""), (106, None)]
    insulted = [(i, f"{salad(20)} grobble snarkpig vilewort {salad(20)}") for i in range(200, 260)]  # made-up insults
    docs += [*insulted, (5, docs[5][1])]  # and a row twice
    docs = [(i, text, "en", "made up", len(text or ""), b"x") for i, text in docs]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, Token_Ids binary"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, *_ in docs if i < 60 or i >= 200]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch_dir)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert set(rows) == {*range(60), 100, 104, 105, 106}
    assert rows[104]["text"] == "write to <EMAIL> today"

    step = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        step = stage(spark, step, scratch_dir)
    own = {(r["doc_id"], r["text"], bytes(r["token_ids"])) for r in step.collect()}
    assert own == {(i, r["text"], bytes(r["token_ids"])) for i, r in rows.items()}
    pieces = byte_bpe.read_ranks(corpus_pipeline.vocabulary_path())
    for r in rows.values():
        assert b"".join(pieces[i] for i in np.frombuffer(r["token_ids"], "<u4")) == (r["text"] or "").encode()


def test_an_empty_table_passes_all_stages(spark, scratch_dir):
    for name, schema in {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
                         "labels": "doc_id bigint, quality int, toxic int", "benchmark": "item_id bigint, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
