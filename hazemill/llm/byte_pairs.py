"""Vectorized byte-level BPE tokenizer for Arrow arrays; ids match the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazemill.llm import batches

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)

# Splitting these off the end of a word leaves far fewer distinct chunks to encode.
_DELIMITERS = ".,;:!?\n"
_IS_DELIMITER = np.array([chr(byte) in _DELIMITERS for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_CHUNKS_PER_CALL = 2000


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets at text boundaries, words' leading spaces and their trailing delimiters.

    A pre-token starts at these offsets regardless of context, so chunks encode independently.
    """
    spaces = np.flatnonzero(data[:-1] == 0x20)
    ends = np.flatnonzero(_IS_DELIMITER.take(data[1:]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = True
    is_boundary[ends[_IS_LETTER[data[ends]]] + 1] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BytePairTokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file, sent to tasks as JSON and built lazily.

    Truncation and padding are disabled and no special tokens are added; special tokens already in
    the text map to their own ids. Null is treated as an empty string or an empty list.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                set(token["content"]) & {" ", *_DELIMITERS}
                or token["lstrip"]
                or token["rstrip"]
                for token in config["added_tokens"]
            )
        )
        if not is_supported:
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves texts as they are"
            )

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode a small list of texts directly with the ``tokenizers`` library."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_chunks(
        self, data: np.ndarray, chunk_offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each chunk, reusing cached results for repeated chunks."""
        return self._memo.apply(
            self._encode_distinct, batches.pack_bytes(data, chunk_offsets)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = batches.unpack_bytes(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        ids, id_offsets = batches.unpack_lists(self.encode_chunks(data, chunk_offsets))
        return batches.pack_lists(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes and offsets of the tokens. Unknown ids produce no bytes."""
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        return batches.unpack_bytes(
            self._spellings.take(pa.array(ids, mask=is_unknown))
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = self.spell(id_lists.flatten().fill_null(-1).to_numpy())
        offsets = batches.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        byte_strings = batches.pack_bytes(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> batches.MemoizedFunction:
        return batches.MemoizedFunction()

    @cached_property
    def _spellings(self) -> pa.LargeBinaryArray:
        # The vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 and up.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        config = json.loads(self._definition)
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        return pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.large_binary()
        )

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        texts = chunks.cast(pa.large_string())
        list_type = pa.list_(pa.int32())
        return pa.concat_arrays(
            [
                pa.array(
                    self.encode_texts(texts[i : i + _CHUNKS_PER_CALL].to_pylist()),
                    list_type,
                )
                for i in range(0, len(texts) + 1, _CHUNKS_PER_CALL)
            ]
        )
