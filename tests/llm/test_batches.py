"""Tests for the NumPy representation of text batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import documents
from riskweave.llm.batches import Words, unique_per_segment, rebatch_by_group
from riskweave.llm.training import draw_sample, train_on_executor
from tests.llm.corpus import random_text, table, words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉ \n\x0b \x00", max_size=40), min_size=1, max_size=6))
def test_words_and_shingles_match_python_reference(texts):
    batch = Words.of(pa.array([text.encode() for text in ["skipped", *texts]])[1:])
    decoded_words = batch.vocabulary.take(batch.codes).cast(pa.string()).to_pylist()
    expected = [words_of(text) for text in texts]
    assert [
        decoded_words[start:stop]
        for start, stop in zip(batch.offsets, batch.offsets[1:], strict=False)
    ] == expected

    hashes, _, offsets = unique_per_segment(*batch.shingles(3))
    shingle_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        for words in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets)) and len(
        set(hashes)
    ) == len(set().union(*shingle_sets))


def test_chunk_size_is_bounded_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(documents, "CHUNK_BYTES", 1000)
    texts = [b"a" * size for size in (100, 100, 5000, 0, 0, 0, 0)]
    assert [len(chunk) for chunk in documents.iter_text_chunks(pa.array(texts))] == [
        2,
        1,
        3,
        1,
    ]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1, 1, 1], [2, 2, 3], [4]]


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [
        (doc_id, random_text(doc_id, 10), "rare" if doc_id < 3 else "common")
        for doc_id in range(60)
    ]
    schema = "doc_id bigint, text string, kind string"
    sample = draw_sample(
        table(spark, rows, schema), "kind", max_texts=20, max_bytes=10**6
    )
    assert sample.classes == ["common", "rare"] and np.bincount(
        sample.targets
    ).tolist() == [17, 3]

    dirty_df = table(
        spark,
        [*rows[::-1], *[rows[5]] * 50, (70, None, "rare"), (71, "no label", None)],
        schema,
    )
    assert (
        draw_sample(dirty_df, "kind", max_texts=20, max_bytes=10**6).texts
        == sample.texts
    )
    assert (
        0
        < sum(
            map(
                len,
                draw_sample(
                    dirty_df, "kind", max_texts=20, max_bytes=300
                ).texts.to_pylist(),
            )
        )
        <= 300
    )


def test_executor_sample_matches_driver_sample(spark):
    def to_arrays(sample):
        return [np.array(sample.texts.to_pylist(), object), sample.targets]

    rows = [
        (doc_id, random_text(doc_id % 25, 10), "rare" if doc_id < 3 else "common")
        for doc_id in range(60)
    ]
    for input_rows in (rows, []):
        documents_df = table(
            spark, input_rows, "doc_id bigint, text string, kind string"
        ).repartition(5)
        executor_sample = train_on_executor(documents_df, "kind", 20, 10**6, to_arrays)
        assert all(
            map(
                np.array_equal,
                executor_sample,
                to_arrays(draw_sample(documents_df, "kind", 20, 10**6)),
            )
        )
