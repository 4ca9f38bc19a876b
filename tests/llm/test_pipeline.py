from collections import Counter

import corpus_pipeline
from daybook.llm.tables import SCHEMAS
from tests.llm.helpers import generate_text


def write_corpus(frame, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        frame(SCHEMAS[name], tables.get(name, [])).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(
    spark, frame, tmp_path, monkeypatch
):
    benchmark_text = generate_text("item", 30)
    clean = {n: generate_text(n, 80) for n in range(120)} | {
        None: generate_text("nameless", 80)
    }
    low_quality = {
        n: generate_text(n, 80).replace(" ", "%%% ") for n in range(200, 230)
    }
    low_quality |= {230: None, 231: "", 232: "again " * 200_000}
    duplicates = {300: clean[0], 301: f"{clean[1]} more"}
    contaminated = {400: f"{generate_text(400, 60)} {benchmark_text}"}
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (5, clean[5])]
    sources = ["a", "b", None]
    corpus_dir = write_corpus(
        frame,
        tmp_path,
        documents=[(n, text, None, sources[(n or 0) % 3], None) for n, text in texts],
        labels=[(n, 1, 0) for n in range(40)] + [(n, 0, 0) for n in range(200, 215)],
        benchmark=[(1, benchmark_text)],
    )
    stage_inputs = []

    def capture_inputs(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    result = corpus_pipeline.run(spark, corpus_dir).collect()

    assert stage_inputs[0] - stage_inputs[1] == Counter(low_quality.keys())
    assert stage_inputs[1] - stage_inputs[2] == Counter([*duplicates, 5])
    assert stage_inputs[3] == Counter(clean.keys())
    assert Counter(row.doc_id for row in result) == stage_inputs[4]
    assert Counter(row.source for row in result) == {"a": 76, "b": 30, None: 15}
    assert len({(row.shard, row.slot) for row in result}) == len(result)


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(frame, tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.collect() == []
