"""Test that documents in flat token files are recovered regardless of block boundaries."""

import numpy as np
import pytest

from panelrank.llm.token_counts import TokenFormat, count_tokens
from tests.comparing import collect_tuples

SEPARATOR_TOKEN_ID = 0x0101
DOC_LENGTHS_BY_FILE = {
    "a.bin": [0, 0, 7, 8, 1, 0, 100, 3],
    "more/odd name%20.bin": [5000],
    "copy.bin": [5000],
    "empty.bin": [],
}


def write_token_files(directory, token_format):
    """Write the files in ``DOC_LENGTHS_BY_FILE`` plus a truncated file, and return the expected rows.

    Adjacent token IDs form the separator's byte pattern across their boundary to catch unaligned matches.
    """
    expected = [("cut.bin", 0, 0, 1, True), ("cut.bin", 1, 2, 9, False)]
    (directory / "more").mkdir(parents=True)
    (directory / "cut.bin").write_bytes(
        np.array([4, SEPARATOR_TOKEN_ID, *[4] * 9], token_format.dtype).tobytes()
        + b"\1"
    )
    (directory / "_SUCCESS").write_bytes(b"not data")
    for file_name, lengths in DOC_LENGTHS_BY_FILE.items():
        token_ids = []
        for doc_index, length in enumerate(lengths):
            expected.append((file_name, doc_index, len(token_ids), length, True))
            token_ids += [*np.resize([0x0100, 0x0001], length), SEPARATOR_TOKEN_ID]
        (directory / file_name).write_bytes(
            np.array(token_ids, token_format.dtype).tobytes()
        )
    return sorted(expected)


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 2**22), (4, 19), (2, 41)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    token_format = TokenFormat(SEPARATOR_TOKEN_ID, token_bytes, block_tokens)
    expected = write_token_files(tmp_path / "my tokens", token_format)
    assert (
        collect_tuples(count_tokens(spark, str(tmp_path / "my tokens"), token_format))
        == expected
    )


def test_counts_tokens_on_filesystem_accessible_only_through_spark(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri()
    )
    token_format = TokenFormat(SEPARATOR_TOKEN_ID, block_tokens=10)
    expected = write_token_files(tmp_path / "files", token_format)
    assert (
        collect_tuples(count_tokens(spark, "viewfs://tokens/data/files", token_format))
        == expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), TokenFormat(0)).isEmpty()


def test_rejects_separator_outside_token_id_range():
    with pytest.raises(ValueError, match="separator"):
        TokenFormat(70_000)
