"""Tests for sampling, holdout splits and text array helpers."""

import zlib

import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from estatehub.llm import corpus, texts
from tests.llm.support import documents, prose, to_string_array
from tests.support import frame, values

TEXT_LISTS = st.lists(st.text("aB é1,.-\n\t ́漢", max_size=30), max_size=8)


@given(TEXT_LISTS)
def test_tokenize_words_extracts_runs_of_letters_marks_and_digits(lines):
    words = texts.tokenize_words(to_string_array(["cut off", *lines])[1:])
    actual = pa.ListArray.from_arrays(words.offsets, words.vocabulary.take(words.ids))
    assert actual.to_pylist() == [
        regex.findall(r"[\pL\pN\pM]+", line.lower()) for line in lines
    ]


@given(TEXT_LISTS, st.integers(1, 50))
def test_iter_batches_yields_each_text_once_and_bounds_batch_size(lines, batch_bytes):
    batches = [
        batch.to_pylist()
        for batch in texts.iter_batches(to_string_array(lines), batch_bytes)
    ]
    assert [line for batch in batches for line in batch] == lines
    assert all(len("".join(batch[:-1]).encode()) < batch_bytes for batch in batches)


def test_holdout_selects_a_quarter_of_documents_by_id_checksum(spark):
    df = frame(spark, "doc_id bigint", None, *range(-20, 20)).select(
        "doc_id", corpus.held_out()
    )
    expected = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n in range(-20, 20)}
    assert dict(values(df)) == expected | {None: False}


def test_bounded_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    rows = (
        [(n, prose(n, 10)) for n in range(300)]
        + [(1, "same")] * 200
        + [(2, "x" * 10_000)]
    )
    docs = documents(spark, rows).select("text")
    row_limited = corpus.bounded_sample(docs, "text", 20, 10**6)["text"].to_pylist()
    assert len(set(row_limited)) == len(row_limited) == 20
    assert (
        corpus.bounded_sample(docs.repartition(5), "text", 20, 10**6)[
            "text"
        ].to_pylist()
        == row_limited
    )
    size_limited = corpus.bounded_sample(docs, "text", 1000, 3000)["text"].to_pylist()
    assert 2800 < len("".join(size_limited)) <= 3000


def test_labelled_sample_ignores_null_and_unmatched_labels_and_keeps_max_label(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None), (None, "d")])
    labels = frame(
        spark,
        "doc_id long, toxic int",
        (1, 0),
        (1, 1),
        (2, None),
        (3, 1),
        (None, 1),
        (7, 1),
    )
    sample = corpus.labelled_sample(docs, labels, ["toxic"], 10, 1000)
    assert sample.to_pylist() == [{"text": "a", "toxic": 1}]
