"""End-to-end tests for the corpus pipeline. Toxic terms and email addresses are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from commitlake.llm import corpus
from commitlake.session import session_setting
from commitlake.sources.scratch import materialize
from tests.building import make_arrow_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(150)]
    pq.write_table(
        make_arrow_table(labels, corpus.labels.schema),
        corpus.labels.path(str(tmp_path)),
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean = {doc_id: generate_text(doc_id) for doc_id in range(300) if doc_id % 10}
    clean |= {400: generate_text(400, 2500)}
    toxic = [
        (doc_id, f"{generate_text(doc_id)} grumbleworm snarlwit")
        for doc_id in range(0, 300, 10)
    ]
    duplicates = [
        (401, clean[1].replace(" ", "  ")),
        (402, f"{clean[400].replace('b', 'B')} more"),
    ]
    rows = [
        *clean.items(),
        *toxic,
        *duplicates,
        (403, f"{generate_text(403)} jo@post.example"),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(corpus.documents.path(folder))

    texts = defaultdict(list)
    for doc_id, _, text in collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "piece", "text"
    ):
        texts[doc_id].append(text)
    assert texts.keys() == clean.keys() | {403, 901, 904, 905, 906, 909, 910, -5, None}
    assert {doc_id: "".join(texts[doc_id]) for doc_id in clean} == clean
    assert [len(texts[doc_id]) for doc_id in (400, 909, 910, None)] == [3, 1, 2, 1]
    assert texts[403][0].startswith(generate_text(403)) and "@" in texts[403][0]
    assert "jo@post" not in texts[403][0]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_extra_columns(spark, folder, name, stage):
    result = stage(spark, documents(spark, []), folder)
    assert result.isEmpty()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == documents(spark, [], clashing=False).dtypes


def test_filter_and_deduplicate_shuffles_texts_once(spark, sample_data, capsys):
    docs = corpus.documents(spark, sample_data)
    retained_keys = materialize(docs.select(corpus.document_key()), "kept")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        corpus.filter_and_deduplicate(docs, retained_keys).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
