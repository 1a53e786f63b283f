"""Binary token files: one array of ids, with Elias-Fano document boundaries.

A file holds, in this order: the ids of all its documents, 16 or 32 bits each;
the document ends and the document ids, both Elias-Fano coded; a JSON footer
with counts and section sizes; the footer's length and a magic number.  Any
document can be read by two small reads, and files are written as a stream.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.batches import slices, texts_of
from tickerlake.llm.elias_fano import EliasFano
from tickerlake.llm.files import attempt_path, open_input, open_output
from tickerlake.llm.tokens import encoder
from tickerlake.session import materialize

MAGIC = b"IDARRAY1"
#: A file is closed once it holds this many ids or documents; readers take this many ids at once.
FILE_IDS, FILE_DOCS, READ_IDS = 64_000_000, 1_000_000, 2_000_000

MANIFEST = "part int, number int, path string, first_doc long, n_docs long, n_ids long"


class TokenFileWriter:
    """Writes one file; documents come in ascending order of their ids."""

    def __init__(self, path: str, width: int):
        self.path, self.n_ids = path, 0
        self._type, self._ends, self._docs = np.dtype(f"<u{width}"), [], []
        self._out = open_output(path)

    @property
    def n_docs(self) -> int:
        return len(self._docs)

    def add(self, doc_id: int, ids: bytes) -> None:
        """Append a document's ids, little-endian and of the file's width."""
        self._out.write(ids)
        self.n_ids += len(ids) // self._type.itemsize
        self._ends.append(self.n_ids)
        self._docs.append(doc_id)

    def close(self) -> tuple[str, int, int, int]:
        """Path, first document id, documents and ids."""
        ends, end_bytes = EliasFano.of(np.array(self._ends)).parts()
        docs, doc_bytes = EliasFano.of(np.array(self._docs) - self._docs[0]).parts()
        fields = {"width": self._type.itemsize, "n_ids": self.n_ids, "first_doc": self._docs[0], "ends": ends, "docs": docs}
        footer = json.dumps(fields).encode()
        self._out.write(end_bytes + doc_bytes + footer + struct.pack("<I", len(footer)) + MAGIC)
        self._out.close()
        return self.path, self._docs[0], len(self._docs), self.n_ids


class TokenFile:
    """Reads documents of one file by range."""

    def __init__(self, path: str):
        self._file = open_input(path)
        size = self._file.size()
        length, magic = struct.unpack("<I8s", self._file.read_at(12, size - 12))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        footer = json.loads(self._file.read_at(length, size - 12 - length))
        self._type, self._first_doc = np.dtype(f"<u{footer['width']}"), footer["first_doc"]
        at = footer["n_ids"] * footer["width"]
        sections = []
        for name in ("ends", "docs"):
            stored = footer[name]["low"] + footer[name]["high"]
            sections.append(EliasFano.from_parts(footer[name], self._file.read_at(stored, at)))
            at += stored
        self._ends, self._docs = sections
        self.n_docs = self._ends.count

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last`` start, and where the last one ends."""
        ends = self._ends.select(max(0, first - 1), last)
        return ends if first else np.concatenate([[0], ends])

    def doc_ids(self, first: int, last: int) -> np.ndarray:
        return self._docs.select(first, last) + self._first_doc

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the whole array."""
        width = self._type.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * width, start * width), self._type)


def _encoded(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Ids of every text, as they will lie in the file, and the range of document ids it belongs to."""
    encode = encoder(tokenizer)
    kind = np.dtype("<u2" if max(encode.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
    end = np.array([end_id], kind).tobytes()
    for batch in slices(batches, "text"):
        ids = encode.encode(batch.column("text"))
        stored = [np.frombuffer(i, "<u4").astype(kind).tobytes() + end for i in ids]
        width = pa.array(np.full(len(ids), kind.itemsize, np.int32))
        part = np.searchsorted(bounds, batch.column("doc_id").fill_null(0).to_numpy()).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(part), width, pa.array(stored, pa.binary())], ["doc_id", "part", "width", "ids"])


def _write(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    part, number, writer = TaskContext.get().partitionId(), 0, None

    def closed() -> pa.RecordBatch:
        row = (part, number, *writer.close())
        return pa.RecordBatch.from_pylist(
            [dict(zip(("part", "number", "path", "first_doc", "n_docs", "n_ids"), row, strict=True))],
            pa.schema({"part": pa.int32(), "number": pa.int32(), "path": pa.string(), "first_doc": pa.int64(), "n_docs": pa.int64(), "n_ids": pa.int64()}),
        )

    for batch in batches:
        for doc_id, width, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "ids")), strict=True):
            writer = writer or TokenFileWriter(attempt_path(folder, ".ids"), width)
            writer.add(doc_id, ids)
            if writer.n_ids >= FILE_IDS or writer.n_docs >= FILE_DOCS:
                yield closed()
                writer, number = None, number + 1
    if writer:
        yield closed()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, under ``folder``.

    Files hold documents in ascending order of ``doc_id``, and so do the files
    among each other.  ``tokenizer`` is the JSON text of a tokenizer.  Returns
    the manifest: a row per file with its path, first document, documents, ids
    and ``start``, the ids in all files before it.  A null text is empty, so
    only ``end_id`` stands for it; rows that repeat are written each; an empty
    table gives no files.
    """
    texts = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id"))
    # Ranges come from the document ids alone, so that texts are read and encoded once.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)
    bounds = np.array(texts.agg(cuts).first()[0] or [], np.int64)[: parts - 1]
    ids = texts.mapInArrow(lambda b: _encoded(b, tokenizer, end_id, bounds), "doc_id long, part int, width int, ids binary")
    ordered = ids.repartitionById(parts, "part").sortWithinPartitions("doc_id", "ids").drop("part")
    files = materialize(ordered.mapInArrow(lambda b: _write(b, folder), MANIFEST), "token_files/manifest")
    # One row per file, so one task can number them.
    earlier = Window.orderBy("first_doc", "part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file, first = TokenFile(row["path"]), 0
            while first < file.n_docs:
                # As many documents as READ_IDS ids hold, at least one.
                bounds = file.bounds(first, min(file.n_docs, first + 10_000))
                taken = max(1, int(np.searchsorted(bounds, bounds[0] + READ_IDS, side="right")) - 1)
                bounds = bounds[: taken + 1]
                ids = file.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
                cuts = (bounds - bounds[0]).tolist()
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch(
                    [
                        pa.array(file.doc_ids(first, first + taken)),
                        pa.array(bounds[:-1] + row["start"]),
                        pa.array(np.diff(bounds)),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                first += taken


def read_documents(files: DataFrame) -> DataFrame:
    """Read every document of a manifest back: where it starts, its ids' count and crc32."""
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
