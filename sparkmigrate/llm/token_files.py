"""Token ids of a corpus in bit-packed files with random access.

A file holds the ids of consecutive documents, each id in the fewest bits that hold the vocabulary.
Ids are packed in blocks of ``BLOCK_IDS``; the footer lists the byte offset of every block and the id
and length of every document. Layout: packed blocks, block offsets, document ids, document lengths
(little-endian 64-bit integers), then ``FOOTER``: magic, bits per id, blocks, documents, ids.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmigrate.llm.tokens import word_encoder
from sparkmigrate.session import new_run_folder, stage_table

BLOCK_IDS = 1 << 16
FOOTER = struct.Struct("<8sqqqq")
MAGIC = b"TOKBITS1"
#: Stands for a null document id in a file.
NO_ID = -(2**63)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, highest first."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype(np.uint32)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        system, name = _open(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        magic, self.bits, blocks, docs, self.n_ids = FOOTER.unpack(self._file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        table = np.frombuffer(self._file.read_at(8 * (blocks + 2 * docs), size - FOOTER.size - 8 * (blocks + 2 * docs)), "<i8")
        self.offsets, self.doc_ids, self.lengths = table[:blocks], table[blocks : blocks + docs], table[blocks + docs :]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, reading only the blocks that hold them."""
        out = []
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            first = block * BLOCK_IDS
            count = min(BLOCK_IDS, self.n_ids - first)
            data = self._file.read_at(-(-count * self.bits // 8), int(self.offsets[block]))
            out.append(unpack_ids(data, self.bits, count)[max(start - first, 0) : stop - first])
        return np.concatenate(out) if out else np.zeros(0, np.uint32)

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every document's position and ids, in order, reading each block once."""
        held, first = np.zeros(0, np.uint32), 0
        for i, (start, length) in enumerate(zip(self.starts.tolist(), self.lengths.tolist())):
            if start + length > first + len(held):
                upto = min(-(-(start + length) // BLOCK_IDS) * BLOCK_IDS, self.n_ids)
                held, first = np.concatenate([held[start - first :], self.read(first + len(held), upto)]), start
            yield i, held[start - first : start - first + length]

    def close(self) -> None:
        self._file.close()


def _footer(bits: int, blocks: int, docs: int, ids: int) -> bytes:
    return FOOTER.pack(MAGIC, bits, blocks, docs, ids)


def _write(definition: str, folder: str, bits: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        doc_ids, lengths, offsets, waiting, held, size = [], [], [], [], 0, 0
        with system.open_output_stream(f"{base}/{name}") as file:

            def flush(count: int) -> None:
                nonlocal waiting, held, size
                ids = np.concatenate(waiting)
                for first in range(0, count, BLOCK_IDS):
                    offsets.append(size)
                    size += file.write(data := pack_ids(ids[first : min(first + BLOCK_IDS, count)], bits)) or len(data)
                waiting, held = [ids[count:]], held - count

            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    lengths.append(len(ids))
                    waiting.append(ids)
                    held += len(ids)
                    if held >= 8 * BLOCK_IDS:
                        flush(held // BLOCK_IDS * BLOCK_IDS)
            if held:
                flush(held)
            for column in (offsets, doc_ids, lengths):
                file.write(np.array(column, "<i8").tobytes())
            file.write(_footer(bits, len(offsets), len(doc_ids), sum(lengths)))
        if doc_ids:
            yield pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "first_id": doc_ids[0], "n_ids": sum(lengths)}])

    return run


def write_token_files(docs: DataFrame, definition: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids to files in ascending order of ``doc_id``.

    ``folder`` must be storage that all executors share; by default it is a new one below the
    session's checkpoint folder. ``end_id`` closes each document; a null text is only that id. Null
    ids come first; rows that repeat an id are ordered by text. Returns the manifest, one row per file:
    ``path`` and ``start``, the number of ids in the files before it. A retried task writes a new
    file, and only files of the manifest count.
    """
    spark = docs.sparkSession
    folder = folder or new_run_folder(spark, "token_files")
    bits = max((Tokenizer.from_str(definition).get_vocab_size() - 1).bit_length(), int(end_id).bit_length(), 1)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", "text")
    files = stage_table(ordered.mapInArrow(
        _write(definition, folder, bits, end_id), "path string, first_id long, n_ids long"), "token_manifest")
    rows, start = [], 0
    for path, _, n in sorted((tuple(r) for r in files.collect()), key=lambda r: r[1]):
        rows.append((path, start))
        start += n
    return spark.createDataFrame(rows, "path string, start long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            file = TokenFile(path)
            sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in file.documents()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), pa.array(file.starts + start),
                 pa.array(file.lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
            file.close()


def read_digests(files: DataFrame) -> DataFrame:
    """Read token files back: per document ``start``, ``n_tokens`` and the CRC-32 of its ids."""
    return files.repartition(max(files.count(), 1), "path").mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
