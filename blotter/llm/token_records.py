"""Token ids as binary record files with an index.

A record is a length of eight bytes, its masked CRC-32C, the ids, and their
masked CRC-32C, all little-endian: the framing that common training readers
take. The index is a table of its own. It says where each document's record
lies, so a reader may fetch records in any order without passing the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from blotter.llm.checksums import crc32c, masked
from blotter.llm.common import saved
from blotter.llm.ordered import with_earlier_total
from blotter.llm.word_tokens import word_tokens
from blotter.session import fresh_path

LENGTH = np.dtype([("length", "<u8"), ("check", "<u4")])
FRAME_BYTES = LENGTH.itemsize + 4
SLICE_BYTES = 4_000_000
INDEX = "id long, file string, offset long, bytes long, id_bytes int, n_tokens long, part int, start_in_part long"


def write_token_records(
    documents: DataFrame,
    tokenizer: str,
    end_id: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    folder: str | None = None,
) -> DataFrame:
    """Encodes every text and writes the ids to record files in ascending order of the documents' ids.

    Returns the index, one row per document: ``id``, ``file``, ``offset`` and
    ``bytes`` of its record, ``id_bytes`` (2 or 4 per token), ``n_tokens`` and
    ``start``, the number of tokens in all documents before it. ``end_id``
    closes each document. A NULL text is like an empty one; rows without an id
    come first, and rows that repeat an id follow each other by a hash of their
    text. Files go to ``folder``, or a new one below the session's shared
    folder; it must be one that pyarrow can write. A task that runs twice
    leaves a file that the index does not name.
    """
    spark = documents.sparkSession
    folder = folder or fresh_path(spark, "llm", "token-records")
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["id", "_tie"]
    cut = rows.withColumn("_tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{part:08d}-{uuid.uuid4().hex}.records"
        encoder, offset, tokens = word_tokens(tokenizer), 0, 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for chunk in _slices(batch, pc.binary_length(batch["text"])):
                    ids, counts = encoder.encode(chunk["text"].to_pylist())
                    if end_id is not None:
                        ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                    sizes = counts * encoder.id_bytes
                    out.write(b"".join(_framed(ids.astype(f"<u{encoder.id_bytes}").tobytes(), sizes)))
                    sizes = sizes + FRAME_BYTES
                    columns = {
                        "id": chunk["id"],
                        "file": [f"{folder}/{name}"] * len(counts),
                        "offset": offset + np.cumsum(sizes) - sizes,
                        "bytes": sizes,
                        "id_bytes": np.full(len(counts), encoder.id_bytes, dtype=np.int32),
                        "n_tokens": counts,
                        "part": np.full(len(counts), part, dtype=np.int32),
                        "start_in_part": tokens + np.cumsum(counts) - counts,
                    }
                    yield pa.RecordBatch.from_pydict(columns)
                    offset, tokens = offset + int(sizes.sum()), tokens + int(counts.sum())

    index = saved(cut.select("id", "text").mapInArrow(write, INDEX), "token-index")
    parts = with_earlier_total(index.groupBy("part").agg(F.sum("n_tokens").alias("total")), "total")
    return index.join(F.broadcast(parts.select("part", "before")), "part").select(  # one row per file
        "id", "file", "offset", "bytes", "id_bytes", "n_tokens", (F.col("before") + F.col("start_in_part")).alias("start")
    )


def _framed(data: bytes, sizes: np.ndarray) -> Iterator[bytes]:
    """The pieces of a file: head, ids and closing checksum of each record."""
    ends = np.cumsum(sizes).tolist()
    payloads = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    heads = np.zeros(len(payloads), dtype=LENGTH)
    heads["length"] = sizes
    heads["check"] = masked(crc32c([int(n).to_bytes(8, "little") for n in sizes]))
    closing = masked(crc32c(payloads)).astype("<u4")
    for k, payload in enumerate(payloads):
        yield from (heads[k].tobytes(), payload, closing[k].tobytes())


def read_token_records(index: DataFrame) -> DataFrame:
    """``index`` rows with ``ids``, read from the files in any order and checked.

    Takes all rows of an index or any part of it. ``ids`` are unsigned 32-bit
    little-endian numbers in a row. A record whose length or checksum does not
    fit raises an error.
    """
    index = index.drop("ids")
    schema = StructType([*index.schema, StructField("ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file = batch.sort_by([("file", "ascending"), ("offset", "ascending")])
            for rows in _slices(by_file, by_file["bytes"]):
                yield rows.append_column("ids", pa.array(_payloads(rows), pa.binary()))

    return index.mapInArrow(read, schema)


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where its rows add up to a few megabytes."""
    parts = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
    cuts = [0, *(np.nonzero(np.diff(parts))[0] + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def _payloads(rows: pa.RecordBatch) -> list[bytes]:
    """The ids of each row's record, read from its file."""
    places = list(zip(*(rows[c].to_pylist() for c in ("file", "offset", "bytes")), strict=True))
    found = []
    for file, records in groupby(places, key=itemgetter(0)):
        files, path = FileSystem.from_uri(file)
        with files.open_input_file(path) as source:
            for _, offset, size in records:
                source.seek(offset)
                found.append(source.read(size))
    heads = np.frombuffer(b"".join(r[: LENGTH.itemsize] for r in found), dtype=LENGTH)
    payloads = [r[LENGTH.itemsize : -4] for r in found]
    closing = np.frombuffer(b"".join(r[-4:] for r in found), dtype="<u4")
    whole = heads["length"] == [len(p) for p in payloads]
    whole &= heads["check"] == masked(crc32c([r[:8] for r in found]))
    whole &= closing == masked(crc32c(payloads))
    if not whole.all():
        file, offset, _ = places[int(np.argmin(whole))]
        raise ValueError(f"damaged record in {file} at byte {offset}")
    widths = rows["id_bytes"].to_pylist()
    return [np.frombuffer(p, f"<u{w}").astype("<u4").tobytes() for p, w in zip(payloads, widths, strict=True)]
