"""Test the block-based separator scan against a sequential scan of each file."""

import numpy as np
import pytest

from tallyhawk.llm.token_counts import count_tokens

SEPARATOR = 0x0102


def find_document_spans(tokens):
    spans, start = [], 0
    for offset, token in enumerate(tokens):
        if token == SEPARATOR:
            spans.append((len(spans), start, offset - start, True))
            start = offset + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 16), (">u4", 10**6)])
def test_merges_document_spans_across_blocks(
    spark, as_if_huge, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(0)
    files = {
        "long.bin": [
            *rng.choice([SEPARATOR, 7, 8, 9], 600),
            *[7] * 100,
            SEPARATOR,
            SEPARATOR,
            5,
        ],
        "on the edge%20.bin": [*[7] * 15, SEPARATOR, SEPARATOR, *[7] * 14, SEPARATOR],
        "separator_bytes_across_two_tokens.bin": [0x0200, 0x0001] * 20,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x02" * (name == "long.bin")
        )
    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR, dtype=dtype, block_tokens=block_tokens
    ).collect()
    expected = [
        (name, *span)
        for name, tokens in files.items()
        for span in find_document_spans(tokens)
    ]
    assert sorted((row.file.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="no token"):
        count_tokens(spark, str(tmp_path), 70_000)
