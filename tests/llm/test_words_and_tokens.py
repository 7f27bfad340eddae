"""Test vectorised word splitting and tokenization against per-text reference implementations."""

import os
from concurrent.futures import ProcessPoolExecutor
from itertools import pairwise
from multiprocessing import get_context
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.shuffle import get_used_memory
from tokenizers import Tokenizer

from tallyhawk.llm.columns import text_slices
from tallyhawk.llm.tokens import TextEncoder, default_tokenizer_path
from tallyhawk.llm.words import split_words
from tests.llm.support import make_edge_case_texts, reference_tokenize


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("aZé,\x00 \t\n\x0b\x1c 😀"), max_size=12), max_size=6
    )
)
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    codes, vocabulary = words.encode()
    decoded = vocabulary.take(codes).to_pylist()
    assert [decoded[start:end] for start, end in pairwise(words.firsts)] == [
        reference_tokenize(text) for text in texts
    ]


def test_splitting_at_punctuation_preserves_byte_offsets():
    text = "«Été» “AS-IS”, nº 5—x"
    words = split_words(pa.array(["first", text]), at_punctuation=True)
    actual = [
        text.encode()[words.origins[index] : words.ends_of(index)].decode()
        for index in range(1, words.firsts[2])
    ]
    assert actual == ["Été", "AS", "IS", "nº", "5", "x"]


def test_slices_respect_max_bytes_except_for_single_oversized_text():
    slices = text_slices(pa.array(["ab", "cd", "e" * 9, "", "f"]), max_bytes=4)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name, specials_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_as_text
    text_batches = [make_edge_case_texts(3000), ["", ""]]
    encoder = TextEncoder(spark, path, specials_as_text=specials_as_text)
    encoded = encoder.encode(pa.record_batch({"text": texts}) for texts in text_batches)
    for texts, (_, ids, offsets) in zip(text_batches, encoded, strict=True):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def megabytes_after_each_task(n_tasks):
    """Simulate a reused worker encoding 10,000 new words per task; return this process's memory in MB after each."""
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(
            broadcast=lambda value: SimpleNamespace(value=value)
        )
    )
    encoder = TextEncoder(session, default_tokenizer_path())
    memory_mb = []
    for task in range(n_tasks):
        text = " ".join(str(10**12 + 10_000 * task + i) for i in range(10_000))
        list(encoder.encode([pa.record_batch({"text": [text]})]))
        memory_mb.append(get_used_memory())
    return memory_mb


def test_worker_memory_stays_bounded_across_tasks():
    # Use a new process, since memory freed by other tests would mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        memory_mb = executor.submit(megabytes_after_each_task, 20).result()
    assert memory_mb[-1] - memory_mb[3] < 20
