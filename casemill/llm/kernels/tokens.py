"""Token ids of many texts, with each distinct word sent through the tokenizer only once."""

import json
import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemill.llm.kernels.arrays import iter_text_slices, to_utf8_buffers

_SLICE_BYTES = 2**25
_DELIMITER_BYTES = b".,\n"
# Letters of up to two bytes, whose class is the same in every recent version of Unicode.
_PLAIN_WORD_PATTERN = r"^ ?[^\PL\x{0800}-\x{10FFFF}]+$"


def splits_at_words(definition: dict) -> bool:
    """Whether this is a byte-level tokenizer whose tokens never span the cuts of `_pieces`."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"].encode()) & set(b" " + _DELIMITER_BYTES)
            for token in definition.get("added_tokens", [])
        )
    )


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of the texts, and the offsets of each text's pieces.

    A cut goes before a space that follows a visible character, between a letter and a mark, and
    between a lone line break and a letter.
    """
    data, offsets = to_utf8_buffers(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    mark = np.logical_or.reduce([data == byte for byte in _DELIMITER_BYTES])
    is_cut[1:-1] = (visible[:-1] & (data[1:] == ord(" "))) | (letter[:-1] & mark[1:])
    is_cut[2:-1] |= visible[:-2] & (data[1:-1] == ord("\n")) & letter[2:]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(cuts, offsets)


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str):
        # A task has one core, and each further thread would only hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_pieces = splits_at_words(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level vocabularies spell the bytes that do not print as characters from U+0100 on.
        unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        self._spelling = {byte: 0x100 + place for place, byte in enumerate(unprintable)}

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, for a few texts at a time."""
        if not self._by_pieces:
            yield from (
                _to_list_array(self._of_texts(part)) for part in iter_text_slices(texts)
            )
            return
        for part in iter_text_slices(texts, _SLICE_BYTES):
            pieces, offsets = zip(*map(_pieces, iter_text_slices(part)), strict=True)
            distinct, places = _dictionary_encode(pieces)
            del pieces
            known = pa.concat_arrays(map(self._of_pieces, iter_text_slices(distinct)))
            start = 0
            for firsts in offsets:
                ids = known.take(places[start : start + firsts[-1]].combine_chunks())
                yield pa.ListArray.from_arrays(ids.offsets.take(firsts), ids.values)
                start += firsts[-1]

    def _of_texts(self, texts: pa.Array) -> Iterator[list[int]]:
        for strings in batched(texts.to_pylist(), 256):
            encoded = self._tokenizer.encode_batch_fast(
                list(strings), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encoded)

    def _of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """A plain word would not be split any further, so it goes straight to the model."""
        is_word = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_utf8_buffers(pieces.filter(is_word))
        spelt = data.tobytes().decode("latin-1").translate(self._spelling)
        tokenize = self._tokenizer.model.tokenize
        ends = offsets.tolist()
        of_words = (
            [token.id for token in tokenize(spelt[a:b])] for a, b in zip(ends, ends[1:])
        )
        both = [
            _to_list_array(self._of_texts(pieces.filter(~is_word))),
            _to_list_array(of_words),
        ]
        return pa.concat_arrays(both).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )


def _dictionary_encode(pieces: Sequence[pa.Array]) -> tuple[pa.Array, pa.ChunkedArray]:
    """The distinct pieces, and each piece's place among them."""
    # Unlike Arrow's own allocator, the system's gives the hash table back once it is freed.
    coded = pc.dictionary_encode(
        pa.chunked_array(pieces), memory_pool=pa.system_memory_pool()
    )
    distinct = (
        coded.chunks[-1].dictionary if coded.num_chunks else pa.array([], pa.string())
    )
    return distinct, pa.chunked_array(
        [chunk.indices for chunk in coded.chunks], pa.int32()
    )


def _to_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    values, offsets = array("i"), array("i", [0])
    for ids in lists:
        values.fromlist(ids)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(values, np.int32)
    )


def token_ids(batches: Iterator[pa.Array], definition: str) -> Iterator[pa.Array]:
    """The ids of each text."""
    encode = Encoder(definition)
    for texts in batches:
        yield pa.concat_arrays(list(encode(texts)))


def token_counts(batches: Iterator[pa.Array], definition: str) -> Iterator[pa.Array]:
    """The number of ids of each text."""
    encode = Encoder(definition)
    for texts in batches:
        yield pa.concat_arrays(
            [pc.list_value_length(ids) for ids in encode(texts)]
        ).cast("int64")
