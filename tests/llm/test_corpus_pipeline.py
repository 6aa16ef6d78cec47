"""Tests for the corpus pipeline. The insults and the password in these documents are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from railtally.llm import jobs
from railtally.llm.runtime import kept
from railtally.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    edit_words,
    generate_text,
    rows_to_arrow,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(data_dir, rows, labels):
    pq.write_table(
        rows_to_arrow(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(rows_to_arrow(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(60)]
    rows = [
        (doc_id, generate_text(doc_id, 150) + " nincompoop" * 4 * toxic)
        for doc_id, toxic in labels
    ]
    rows += [
        (100, f"Nincompoops {generate_text(100, 100)} nincompop nincompoop nincompoop"),
        (101, generate_text(20, 150).replace("k", "K")),
        (102, edit_words(generate_text(21, 150), [70])),
        *[(103, f"{generate_text(103, 60)} password=hunter22")] * 2,
        *[(104, None), (105, ""), (None, generate_text(106, 40_000))],
    ]
    data_dir = write_corpus(tmp_path, rows, labels)
    docs = with_conflicting_columns(
        jobs.read_table(spark, data_dir, "documents"), "score", "kept", "class_id"
    )

    expected_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(20), 100}, {20, 104}, {102}, set()]
    ):
        input_docs = docs
        docs = kept(stage(spark, docs, data_dir))
        remaining = docs.collect()
        expected_ids -= dropped_ids
        assert (
            docs.dtypes == input_docs.dtypes
            and {row["doc_id"] for row in remaining} == expected_ids
        )
        assert_conflicting_columns_preserved(remaining)
    (redacted,) = [row for row in remaining if row["doc_id"] == 103]
    assert redacted["text"].endswith("password=[REDACTED]") and redacted[
        "n_chars"
    ] == len(redacted["text"])

    segments = corpus_pipeline.packed(spark, docs, data_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(jobs.PACKING_VOCABULARY))
    for row in remaining:
        ids = np.frombuffer(
            b"".join(
                segment["ids"]
                for segment in segments
                if segment["doc_id"] == row["doc_id"]
            ),
            "<u4",
        )
        assert ids.tolist() == [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
