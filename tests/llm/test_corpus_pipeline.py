import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from namesake.llm import queries
from namesake.llm.tables import SCHEMAS, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, table


def write_tables(spark, data_dir, **tables):
    for name, table_rows in tables.items():
        pq.write_table(
            table(spark, SCHEMAS[name], table_rows).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_packed_sequences_reflect_every_stage(spark, tmp_path, output):
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 90)}\n{generate_text(-doc_id, 90)}x"
        for doc_id in range(1, 60)
    }
    # The low-quality documents and the password are synthetic test data.
    low_quality_texts = {
        doc_id: generate_text(doc_id, 90).replace(" ", "### ")
        for doc_id in range(100, 110)
    }
    injected_texts = {
        201: clean_texts[1],
        202: f"{generate_text(202, 90)}\n{generate_text(2, 90)}",
        203: clean_texts[3].replace("\n", " "),
        204: f"{generate_text(204, 300)} password=0123456789abcdef",
    }
    texts = clean_texts | low_quality_texts | injected_texts
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, "en", f"source {doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in clean_texts))
            for doc_id in clean_texts | low_quality_texts
            if doc_id % 2
        ],
    )
    pieces = rows(
        corpus_pipeline.run(spark, data_dir, output), "doc_id", "start", "ids"
    )

    stage_outputs = [
        pq.read_table(f"{output}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_id_diffs = [
        set(stage["doc_id"].to_pylist()) ^ set(clean_texts) for stage in stage_outputs
    ]
    assert doc_id_diffs == [
        {201, 202, 203, 204},
        {202, 203, 204},
        {202, 204},
        {202, 204},
    ]
    assert all(
        tuple(stage.column_names) == corpus_pipeline.DOCUMENT_COLUMNS
        for stage in stage_outputs
    )
    assert all(
        len(text) == n_chars
        for stage in stage_outputs
        for text, n_chars in rows(stage, "text", "n_chars")
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    ids_by_doc = {}
    for doc_id, _, ids in pieces:
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    modified_texts = {
        202: generate_text(202, 90),
        204: f"{generate_text(204, 300)} password=[REDACTED]",
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == clean_texts | modified_texts


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, labels=[])
    edge_case_df, empty_df = (
        with_conflicting_columns(documents(spark, input_rows))
        for input_rows in (EDGE_CASE_DOCUMENTS, [])
    )
    all_doc_ids = [None, -6, 1, 2, 3, 4, 5, 5, 5]
    expected = [
        [None, -6, 4, 5, 5, 5],
        all_doc_ids,
        [None, -6, 1, 4, 5, 5],
        all_doc_ids,
        all_doc_ids,
    ]
    for (name, stage), doc_ids in zip(corpus_pipeline.STAGES, expected, strict=True):
        result_df = stage(spark, edge_case_df, data_dir)
        if name == "packing":
            result_df = result_df.filter("start = 0")
        else:
            assert result_df.dtypes == documents(spark, []).dtypes
        assert [row[0] for row in rows(result_df, "doc_id")] == doc_ids
        assert rows(stage(spark, empty_df, data_dir)) == []
