"""End-to-end tests for the corpus pipeline, with one synthetic case targeting each stage."""

from hashlib import sha256

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, bag, generate_text
from tests.llm.test_toxicity import make_toxic_text


def write_tables(frame, data_dir, docs, labels, items):
    frame(EDGE_CASE_SCHEMA, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{data_dir}/documents.parquet")
    frame("doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame("item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_content(
    spark, frame, tmp_path, monkeypatch
):
    texts = {
        doc_id: make_toxic_text(doc_id) if doc_id < 140 else generate_text(doc_id, 60)
        for doc_id in range(100, 300)
    }
    labels = [(doc_id, int(doc_id < 140)) for doc_id in texts]
    benchmark_item = generate_text(1, 30)
    texts |= {
        300: f"{generate_text(300, 20)}\n{texts[299]}",
        301: generate_text(301, 3_000),
        302: generate_text(301, 3_000) + " more",
        303: f"{generate_text(303, 50)} {benchmark_item}",
    }
    docs = [*EDGE_CASE_ROWS, *((*row, *EDGE_CASE_ROWS[0][2:]) for row in texts.items())]
    write_tables(frame, tmp_path, docs, labels, [(1, benchmark_item)])

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    ids = [bag(row[:1] for row in rows) for rows in stage_inputs]
    dropped_ids = [
        sorted(doc_id for (doc_id,) in before - after)
        for before, after in zip(ids, ids[1:])
    ]
    assert dropped_ids == [list(range(100, 140)), [], [2, 3, 4, 5, 302], [303]]
    assert all(
        rows[0].__fields__ == stage_inputs[0][0].__fields__ for rows in stage_inputs
    )
    [deduped_doc] = [row for row in stage_inputs[-1] if row.doc_id == 300]
    assert (deduped_doc.text, deduped_doc.n_chars) == (
        generate_text(300, 20),
        len(generate_text(300, 20)),
    )
    digests = (
        (row.doc_id, sha256((row.text or "").encode()).hexdigest())
        for row in stage_inputs[-1]
    )
    assert bag(encoded_df.select("doc_id", "decoded_sha256")) == bag(digests)


def test_empty_tables_produce_empty_result(spark, frame, tmp_path, capsys):
    write_tables(frame, tmp_path, [], [], [])
    data_dir = str(tmp_path)
    run_dir = str(tmp_path / "run")
    assert corpus_pipeline.run(spark, data_dir, run_dir).count() == 0

    corpus_pipeline.main([data_dir, run_dir, "--resume"])
    *count_lines, path_line = capsys.readouterr().out.splitlines()
    assert count_lines == [f"{name}: 0 rows" for name, _ in corpus_pipeline.STAGES]
    assert "ids" in spark.read.parquet(path_line.removeprefix("written to ")).columns
