"""Token ids in compressed files from which single documents can be read.

A file is a run of independent Zstandard frames, one for each document, in the
seekable format: a trailing table lists the size and checksum of every frame.
A reader fetches that table and then only the frames it wants. Ids are
little-endian unsigned numbers of two bytes, or four if the vocabulary needs
them. One skippable frame, which other Zstandard readers ignore, holds the
width of an id and the document ids.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.files import one_task_each, open_file, open_part, part_number
from eventmarts.storage import new_run_folder, read_table

INDEX_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
#: Stands for a null doc_id in files.
NO_ID = -(2**63)



def _byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in printable)}


class Encoder:
    """A tokenizer that remembers the ids of words it has seen.

    Byte-level vocabularies never join text across a space that a word follows,
    so there each word with its space is encoded once. Words of Latin letters,
    which may end in a comma or full stop, go straight to the vocabulary's merge
    rules. Other vocabularies encode every text as a whole.
    """

    BYTE_LETTERS = _byte_letters()

    _loaded: dict[str, Encoder] = {}

    def __init__(self, definition: str, most_words: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        rules = re.search(r'"normalizer":\s*null,\s*"pre_tokenizer":\s*\{([^{}]*)\}', definition)
        self.by_word = bool(rules) and all(re.search(rule, rules[1]) for rule in (
            r'"type":\s*"ByteLevel"', r'"add_prefix_space":\s*false', r'"use_regex":\s*true'))
        self.most_words = most_words
        self.words: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.marks = dict(zip(",.", self._encode([",", "."])))

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The encoder of a definition, loaded once in each Python process."""
        if definition not in cls._loaded:
            cls._loaded[definition] = cls(definition)
        return cls._loaded[definition]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def _learn(self, new: set[str]) -> None:
        """Remember words that follow a space."""
        words, others, space = self.words, [], chr(self.BYTE_LETTERS[32])
        for word in new:
            stem = word[:-1] if word[-1:] in self.marks else word
            if not stem.isalpha() or max(stem) >= "\u0250":
                others.append(word)
                continue
            ids = words.get(stem)
            if ids is None:
                letters = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.BYTE_LETTERS)
                ids = words[stem] = np.array([t.id for t in self.model.tokenize(space + letters)], self.kind).tobytes()
            if stem is not word:
                words[word] = ids + self.marks[word[-1]]
        words.update(zip(others, self._encode([" " + w for w in others])))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as bytes."""
        for text in texts:
            if not self.by_word:
                yield self._encode([text])[0]
                continue
            words = self.words
            first, *rest = text.split(" ")
            new = set(rest).difference(words)
            if new and any(not w or w[0].isspace() for w in new):  # such a space belongs to what is before it
                first, *rest = re.split(r" (?=\S)", text)
                new = set(rest).difference(words)
            if new:
                if len(words) > self.most_words:
                    words.clear()
                    new = set(rest)
                self._learn(new)
            yield b"".join([self._encode([first])[0], *map(words.__getitem__, rest)])


def write_frames(stream, documents: Iterator[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write documents (id and token bytes) as one file; returns how many documents and tokens it holds."""
    compressor = zstandard.ZstdCompressor(level=3)
    table, ids, tokens = [], [], 0
    for doc_id, data in documents:
        frame = compressor.compress(data)
        stream.write(frame)
        table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        ids.append(NO_ID if doc_id is None else doc_id)
        tokens += len(data) // width
    index = struct.pack("<q", width) + np.array(ids, "<i8").tobytes()
    stream.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
    table.append((len(index) + 8, 0, 0))
    entries = np.array(table, "<u4").tobytes()
    stream.write(struct.pack("<II", TABLE_MAGIC, len(entries) + 9) + entries)
    stream.write(struct.pack("<IBI", len(table), WITH_CHECKSUMS, SEEKABLE_MAGIC))
    return len(ids), tokens


def read_frames(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a file, with their token ids; of `wanted` doc_ids, or all.

    Only the frames of these documents are read and decompressed. A frame that
    differs from its checksum raises ValueError.
    """
    with open_file(path) as file:
        size = file.size()
        file.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no table of frames at its end")
        file.seek(size - 9 - 12 * n)
        table = np.frombuffer(file.read(12 * n), "<u4").reshape(-1, 3)
        starts = np.cumsum(table[:, 0], dtype=np.int64) - table[:, 0]
        file.seek(int(starts[-1]) + 8)
        index = np.frombuffer(file.read(int(table[-1, 0]) - 8), "<i8")
        decompressor = zstandard.ZstdDecompressor()
        for i, doc_id in enumerate(index[1:].tolist()):
            doc_id = None if doc_id == NO_ID else doc_id
            if wanted is not None and doc_id not in wanted:
                continue
            file.seek(int(starts[i]))
            data = decompressor.decompress(file.read(int(table[i, 0])), max_output_size=int(table[i, 1]) or 1)
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table[i, 2]:
                raise ValueError(f"{path}: the frame of document {doc_id} is damaged")
            yield doc_id, np.frombuffer(data, f"<u{index[0]}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2) -> DataFrame:
    """Encode all documents and write them in ascending doc_id order: path, start, n_docs, n_tokens for each file.

    `tokenizer` is the path of a definition for the tokenizers library; `end_id`
    ends each document. `start` is the number of ids in earlier files. Null texts
    are empty, null doc_ids come first, rows that repeat a doc_id are separate
    documents, and other columns are ignored. An empty table makes no files or
    empty ones.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches):
        encoder = Encoder.of(definition.value)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        stream, path = open_part(folder, ".zst")
        with stream:
            counts = write_frames(stream, (
                (doc_id, data + end) for batch in batches
                for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoder.encode(
                    text.as_py() or "" for text in batch.column("text")))), encoder.kind.itemsize)
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "n_docs", "n_tokens"), (path, *counts)))])

    written = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, n_docs long, n_tokens long").collect()
    )
    rows, start = [], 0
    for path, n_docs, n_tokens in sorted(written, key=lambda row: part_number(row["path"])):
        rows.append((path, start, n_docs, n_tokens))
        start += n_tokens
    return one_task_each(docs.sparkSession, rows, "path string, start long, n_docs long, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """What files hold: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of ids as 32-bit numbers)."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows = []
                for doc_id, ids in read_frames(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back.

    `tokenizer` is by default the 50,000-word byte-level vocabulary in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, new_run_folder(spark, "corpus/token_files"), path))
