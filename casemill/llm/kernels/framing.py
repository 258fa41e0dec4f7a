"""Length-delimited record format with an offset index. All numbers are little-endian.

record   uint64 length, uint32 masked length CRC-32, payload, uint32 masked payload CRC-32
payload  int64 doc_id, uint8 doc_id non-null flag, uint8 bytes per token id (2 or 4), token ids
index    uint64 offset and uint64 size (including framing) for each record
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from casemill.llm.kernels.arrays import lengths_to_offsets
from casemill.llm.kernels.tokens import Encoder

_LENGTH = "<Q"
_CHECKSUM = "<I"
_HEAD = "<q?B"
_INDEX_ENTRY = "<QQ"
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 2**20
_IDS_PER_BATCH = 2**20
_BYTES_PER_FETCH = 2**25
_RECORDS_PER_FETCH = 2**16

Document = tuple[int | None, np.ndarray]


def compute_masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, rotated and offset so it stays reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document's token ids as a framed record."""
    byte_width = 2 if token_ids.max(initial=0) < 2**16 else 4
    header = pack(_HEAD, doc_id or 0, doc_id is not None, byte_width)
    payload = header + token_ids.astype(f"<u{byte_width}").tobytes()
    length = pack(_LENGTH, len(payload))
    return b"".join(
        [
            length,
            compute_masked_checksum(length),
            payload,
            compute_masked_checksum(payload),
        ]
    )


def read_record(stream: BinaryIO, name: str) -> Document:
    """Read the next record from the stream, raising `OSError` if it is corrupt or truncated."""

    def read_verified(size: int) -> bytes:
        data = stream.read(size)
        if stream.read(calcsize(_CHECKSUM)) != compute_masked_checksum(data):
            raise OSError(f"Damaged record in {name}")
        return data

    payload = read_verified(*unpack(_LENGTH, read_verified(calcsize(_LENGTH))))
    doc_id, has_id, byte_width = unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{byte_width}", offset=calcsize(_HEAD)
    )


def write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition and write its records and index under a name unique to this attempt."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    shard_id = TaskContext.get().partitionId()
    encode = Encoder(tokenizer)
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    n_records = n_tokens = offset = 0
    with (
        filesystem.open_output_stream(
            f"{path}/{name}.records", buffer_size=_BUFFER_BYTES
        ) as records,
        filesystem.open_output_stream(
            f"{path}/{name}.index", buffer_size=_BUFFER_BYTES
        ) as index,
    ):
        for batch in chain([first_batch], batches):
            encoded = chain.from_iterable(encode(batch["text"]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                size = records.write(
                    frame(doc_id, np.append(ids.values, np.int32(end_id)))
                )
                index.write(pack(_INDEX_ENTRY, offset, size))
                n_records, n_tokens, offset = (
                    n_records + 1,
                    n_tokens + len(ids) + 1,
                    offset + size,
                )
    metadata = {
        "shard": shard_id,
        "name": name,
        "n_records": n_records,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    records: Iterable[tuple[int, Document]], place: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple[int, Document]]) -> pa.RecordBatch:
        sequences = [ids.astype("<u4") for _, (_, ids) in buffer]
        lengths = np.fromiter(map(len, sequences), np.int64)
        columns = {
            "doc_id": pa.array([doc_id for _, (doc_id, _) in buffer], pa.int64()),
            place: [position for position, _ in buffer],
            "n_tokens": lengths,
            "ids_crc32": [zlib.crc32(ids) for ids in sequences],
        }
        if with_ids:
            flat_ids = np.concatenate(sequences).astype(np.int32)
            columns["ids"] = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), flat_ids
            )
        return pa.record_batch(columns)

    buffer, n_tokens = [], 0
    for position, document in records:
        buffer.append((position, document))
        n_tokens += len(document[1])
        if n_tokens >= _IDS_PER_BATCH:
            yield build_batch(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield build_batch(buffer)


def scan_shards(
    shards: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Read all records from the shards sequentially."""
    filesystem, path = fs.FileSystem.from_uri(folder)

    def iter_records() -> Iterator[tuple[int, Document]]:
        for shard in _rows(shards):
            file_path = f"{path}/{shard['name']}.records"
            token_offset = shard["start"]
            with filesystem.open_input_stream(
                file_path, buffer_size=_BUFFER_BYTES
            ) as stream:
                for _ in range(shard["n_records"]):
                    document = read_record(stream, file_path)
                    yield token_offset, document
                    token_offset += len(document[1])

    return _to_record_batches(iter_records(), "start", with_ids)


def scan_indexes(
    shards: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read each record's byte offset and size from the shard indexes."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    for shard in _rows(shards):
        with filesystem.open_input_stream(
            file_path := f"{path}/{shard['name']}.index"
        ) as stream:
            entries = stream.readall()
        if len(entries) != shard["n_records"] * calcsize(_INDEX_ENTRY):
            raise OSError(f"Damaged index {file_path}")
        offsets, sizes = np.frombuffer(entries, "<i8").reshape(-1, 2).T
        shard_columns = {
            key: pa.repeat(shard[key], len(offsets)) for key in ("shard", "name")
        }
        yield pa.record_batch(shard_columns | {"offset": offsets, "size": sizes})


def _coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        n_bytes += entry["size"]
        if n_bytes >= _BYTES_PER_FETCH or len(batch) >= _RECORDS_PER_FETCH:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def fetch_records(
    entries: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Fetch the records referenced by the index entries, preserving entry order.

    Reads are grouped into bounded batches, each opening a file once and reading it in offset order.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    location_key = itemgetter("name", "offset")

    def fetch_batch(batch: list[dict]) -> list[tuple[int, Document]]:
        documents = {}
        for name, shard_entries in groupby(
            sorted(batch, key=location_key), itemgetter("name")
        ):
            with filesystem.open_input_file(
                file_path := f"{path}/{name}.records"
            ) as source:
                for entry in shard_entries:
                    reader = pa.BufferReader(
                        source.read_at(entry["size"], entry["offset"])
                    )
                    documents[location_key(entry)] = read_record(reader, file_path)
        return [(entry["draw"], documents[location_key(entry)]) for entry in batch]

    records = chain.from_iterable(map(fetch_batch, _coalesce_reads(_rows(entries))))
    return _to_record_batches(records, "draw", with_ids=True)
