import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from casemill.errors import OutputError
from casemill.llm.kernels import framing
from casemill.llm.kernels.tokens import Encoder
from casemill.llm.records import RecordFolder
from casemill.llm.tokens import load_tokenizer
from tests.llm.corpus import documents, generate_text, with_clashing_columns

ROWS = [(n * 37 % 101, generate_text(n, 3 * n, "bb")) for n in range(100)]
ROWS += [
    (-5, None),
    (200, ""),
    (2**40, generate_text(1, 100_000)),
    (None, "é😀"),
    (300, "a"),
    (300, "a"),
]


def reference_token_ids(
    tokenizer_json: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(file):
    tokenizer_json = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    fragments = [
        *"   \n\n\t\r..,,'aZé×ßж7中😀\x00\x1c\x85\xa0 ́",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(8000)]

    token_ids = pa.concat_arrays(
        list(Encoder(tokenizer_json)(pa.array([*texts, None])))
    )

    assert token_ids.to_pylist() == reference_token_ids(tokenizer_json, [*texts, None])


@pytest.fixture
def written(spark, as_if_large, tmp_path) -> tuple[RecordFolder, Path]:
    path = tmp_path / "token records"
    docs = with_clashing_columns(documents(spark, ROWS))
    return (
        RecordFolder(spark, str(path)).write(docs, load_tokenizer(), end_id=70_000),
        path,
    )


def expected() -> list[tuple]:
    doc_ids, texts = zip(
        *sorted(ROWS, key=lambda row: (row[0] is not None, row[0])), strict=True
    )
    return [
        (doc_id, [*token_ids, 70_000])
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(load_tokenizer(), texts)
        )
    ]


def test_reads_records_in_id_order_or_shuffled_by_seed(written):
    folder, _ = written
    token_offsets = [0, *accumulate(len(ids) for _, ids in expected())]

    assert folder.manifest().count() > 3
    assert folder.read().orderBy("start").collect() == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, ids), start in zip(expected(), token_offsets, strict=False)
    ]

    shuffled_rows, same_seed_rows, other_seed_rows = (
        folder.read_shuffled(seed).select("doc_id", "ids").collect()
        for seed in (1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert sorted(map(tuple, shuffled_rows), key=str) == sorted(expected(), key=str)


@pytest.mark.parametrize("bound", ["_BYTES_PER_FETCH", "_RECORDS_PER_FETCH"])
def test_records_preserve_entry_order_across_fetches(tmp_path, monkeypatch, bound):
    entries = []
    for doc_id in range(300):
        with open(tmp_path / f"{doc_id % 3}.records", "ab") as shard:
            location = {"name": str(doc_id % 3), "offset": shard.tell(), "draw": doc_id}
            entries.append(
                location
                | {"size": shard.write(framing.frame(doc_id, np.arange(doc_id)))}
            )
    random.Random(0).shuffle(entries)
    monkeypatch.setattr(framing, bound, 100)

    batches = framing.fetch_records(
        pa.Table.from_pylist(entries).to_batches(70), str(tmp_path)
    )

    assert [
        (row["doc_id"], row["ids"]) for batch in batches for row in batch.to_pylist()
    ] == [(entry["draw"], list(range(entry["draw"]))) for entry in entries]


def test_record_and_index_binary_layout(spark, tmp_path):
    def compute_masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return ((int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    RecordFolder(spark, str(tmp_path)).write(
        documents(spark, [(7, "Hello")]), load_tokenizer()
    )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<qBBHH", 7, 1, 2, 15496, 0)
    (records_path,), (index_path,) = tmp_path.glob("*.records"), tmp_path.glob(
        "*.index"
    )
    assert records_path.read_bytes() == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)
    assert index_path.read_bytes() == struct.pack("<QQ", 0, 30)


def test_ignores_orphan_files_and_detects_corruption(spark, written):
    folder, path = written
    shard = max(path.glob("*.records"))
    valid_bytes = shard.read_bytes()
    (path / "shard-000000-lost.records").write_bytes(valid_bytes[:50])

    assert folder.read(with_ids=False).count() == len(ROWS)
    with pytest.raises(OutputError):
        folder.write(documents(spark, []), load_tokenizer())
    # Simulate corruption with a flipped bit and a truncated file.
    for corrupt_bytes in (
        valid_bytes[:25] + bytes([valid_bytes[25] ^ 1]) + valid_bytes[26:],
        valid_bytes[:-3],
    ):
        shard.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match="Damaged record"):
            folder.read().count()


def test_empty_input(spark, tmp_path):
    folder = RecordFolder(spark, str(tmp_path)).write(
        documents(spark, []), load_tokenizer()
    )

    assert folder.read().count() == folder.read_shuffled(0).count() == 0
