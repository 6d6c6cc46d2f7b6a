"""The corpus pipeline on the table with nulls and repeats: what each stage keeps and removes."""

import corpus_pipeline
from tickerflow.llm.personal_data import base_spans
from tickerflow.llm.storage import stored


def test_stages(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, root), name)
        if name == "encoding":
            assert {r.doc_id for r in out.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
            break
        assert out.columns == docs.columns
        kept[name] = (docs.count(), out.count())
        docs = out
    for name in ("toxicity", "near-duplicates", "decontamination"):
        before, after = kept[name]
        assert before * 0.5 < after < before, kept
    assert kept["personal-data"][0] == kept["personal-data"][1]
    assert not [r for r in docs.collect() if r.text and base_spans(r.text)]
