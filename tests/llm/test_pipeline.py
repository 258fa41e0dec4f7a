from collections import Counter

import pytest

import corpus_pipeline
from casemill.errors import OutputError
from tests.llm.corpus import (
    documents,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.llm.test_toxicity import generate_toxic_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, folder, rows, labels) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("corpus")
    langs = ["aa", "aa", "aa", "bb"]
    rows = [
        (n, generate_text(n, 200, langs[n % 4]), langs[n % 4], f"s{n % 5 // 4}")
        for n in range(300)
    ]
    rows += [(n, generate_toxic_text(n, 200), "aa", "s0") for n in range(300, 350)]
    rows += [
        (400 + n, replace_random_words(text, n % 2, n), lang, "s0")
        for n, text, lang, _ in rows[:20]
    ]
    rows += [
        (500, None),
        (501, ""),
        (502, "1 2 3"),
        rows[30],
        (None, generate_text(777)),
    ]
    rows += [(600, generate_text(600, 12_000), None, None)]
    labels = [(n, int(n >= 300)) for n in range(0, 350, 2)] + [(None, 1), (1, None)]
    input_dir = write_tables(spark, folder, rows, labels)
    output_dir = str(folder / "out")
    corpus_pipeline.run(spark, input_dir, output_dir)
    return input_dir, output_dir


def test_each_stage_processes_previous_stage_output(spark, finished):
    input_dir, output_dir = finished
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name in STAGE_NAMES]

    raw, language_filtered, non_toxic, deduplicated, mixed, packed = (
        Counter(row.doc_id for row in df.collect()) for df in (docs, *stage_dfs)
    )

    assert all(df.schema == docs.schema for df in stage_dfs[:-1])
    assert raw - language_filtered == Counter([500, 501, 502])
    assert language_filtered - non_toxic == Counter(range(300, 350))
    assert non_toxic - deduplicated == Counter([30, *range(400, 420)])
    assert mixed < deduplicated and set(packed) == set(mixed)
    source_counts = dict(stage_dfs[3].groupBy("source").count().collect())
    assert source_counts["s0"] < 2 * source_counts["s1"]


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )

    assert corpus_pipeline.run(spark, *finished).count() > 50


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_resume_fails_when_input_tables_change(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, folder: docs)]
    )
    input_dir = write_tables(spark, tmp_path, [(1, generate_text(1))], [(1, 0)])
    output_dir = str(tmp_path / "out")
    corpus_pipeline.run(spark, input_dir, output_dir)

    path = f"{input_dir}/{table}.parquet"
    spark.read.parquet(path).write.mode("append").parquet(path)

    for folder in (output_dir, input_dir):
        with pytest.raises(OutputError, match="take a new folder"):
            corpus_pipeline.run(spark, input_dir, folder)


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
