"""Token files against the tokenizer itself, and reading of single documents."""

import os
import zlib

import numpy as np
import pytest

from eventmarts.llm.token_frames import read_frames, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["Hello, wide world.", "", None, " two  spaces \n and a line\n\n end ", "tab\tit's é 😀 ñandú. x² 12 3.4", "same", "same",
         "<|endoftext|> in a text", "long " * 5000]


def token_ids(text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids, 2]


def test_files_hold_the_tokenizers_ids(docs_of, scratch):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (100, "again")]
    files = write_token_files(docs_of(rows), f"{scratch}/tokens", VOCABULARY)
    found = sorted((tuple(r) for r in read_token_files(files).collect()), key=lambda r: r[1])
    ids = [r[0] for r in found]
    assert ids == [None, *sorted(i for i in ids if i is not None)]
    expected = {}
    for doc, text in rows:
        data = token_ids(text)
        expected.setdefault(doc, set()).add((len(data), zlib.crc32(np.array(data, "<u4").tobytes())))
    start = 0
    for doc, at, size, crc in found:
        assert at == start and (size, crc) in expected[doc]
        start += size


def test_readers_fetch_single_documents_and_notice_damage(docs_of, scratch):
    files = write_token_files(docs_of([(i, f"text number {i}") for i in range(50)]).coalesce(1), f"{scratch}/t", VOCABULARY)
    paths = [f.path for f in files.collect() if f.n_docs]
    found = {doc: ids.tolist() for path in paths for doc, ids in read_frames(path, {17, 33})}
    assert found == {i: token_ids(f"text number {i}") for i in (17, 33)}
    data = bytearray(open(paths[0], "rb").read())
    data[9] ^= 255  # deliberately corrupted for this test
    with open(paths[0], "wb") as file:
        file.write(data)
    with pytest.raises(Exception):
        list(read_frames(paths[0]))


def test_no_documents(docs_of, scratch):
    assert read_token_files(write_token_files(docs_of([]), f"{scratch}/none", VOCABULARY)).count() == 0
