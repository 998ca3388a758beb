"""BPE encoding and decoding that matches the ``tokenizers`` library for the same tokenizer file.

Supports byte-level BPE with or without an end-of-word suffix. Each block of texts is split into fragments at word
boundaries, the distinct fragments are encoded by ``PrefixEncoder``, and their token ids are gathered with Arrow.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from tieweave.llm.arrays import to_binary_array, get_bytes_and_offsets
from tieweave.llm.merges import MergeRules, PrefixEncoder
from tieweave.llm.words import BYTE_ALPHABET, WordSplitter, unspell, find_word_breaks
from tieweave.llm.workers import map_texts, prepare_workers, with_fields

# Larger blocks have a higher share of duplicate fragments, which are encoded only once.
BLOCK_BYTES = 8 * 2**20

_WORD_LIST_TYPE = pa.list_(pa.string())


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer column functions. Lookup tables (a few MB) are shipped to the executors, which need no local file."""

    codec: Codec

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Codec(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncating or adding special tokens. Null or empty text yields ``[]``."""
        return map_texts(
            lambda texts: self.codec.encode(texts), text, "array<int>", BLOCK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Nulls and unknown ids are skipped."""
        prepare_workers(SparkSession.active())

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.codec.decode(id_lists)

        return decode_ids(coalesce(ids, array()).cast("array<int>"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add token ``ids`` and the text ``decoded`` from them, which shows the input a model actually receives.

    Null text is treated as empty. All rows, including duplicates, and all other columns are preserved. Existing
    ``ids`` and ``decoded`` columns are overwritten. Does not shuffle.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.codec.decode(ids)], ["ids", "decoded"]
        )

    result_struct = map_texts(
        encode_and_decode, text, "struct<ids: array<int>, decoded: string>", BLOCK_BYTES
    )
    return with_fields(docs, result_struct, "ids", "decoded")


class Codec:
    """Encodes and decodes Arrow arrays. Raises ``ValueError`` for a tokenizer config it cannot reproduce exactly."""

    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        ):
            raise ValueError("a model other than plain BPE is not supported")
        if decoder is not None and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        self._splitter = WordSplitter(config)
        self._encoder = PrefixEncoder(_build_merge_rules(model))
        self._marks_word_ends = bool(model.get("end_of_word_suffix"))
        self._restores_bytes = decoder is not None

        to_bytes = unspell if self._restores_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        bytes_by_id.update(
            {
                token_id: content.encode()
                for content, token_id in self._splitter.added.items()
            }
        )
        self.size = max(bytes_by_id) + 1
        self._written = pa.array(
            map(bytes_by_id.get, range(self.size + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = find_word_breaks(data.tobytes())
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary.cast(pa.string())).take(
            fragments.indices
        )
        return _concat_lists(ids, np.searchsorted(boundaries, offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.fill_null(self.size).to_numpy().view(np.uint32)
        tokens = self._written.take(np.minimum(flat_ids, self.size))
        offsets = ids.offsets.to_numpy()
        if tokens.null_count:
            offsets = offsets - np.searchsorted(
                pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
            )
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._restores_bytes:
            joined = pc.binary_join(token_lists, b"").to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in joined], pa.string()
            )
        return pc.binary_join(token_lists, b" ").cast(pa.string())

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments. Most are single words and take the fast path; only the rest are split in Python."""
        single_words = self._splitter.single_words(fragments)
        word_lists = pa.array(
            map(
                self._splitter.split,
                fragments.filter(single_words.is_null()).to_pylist(),
            ),
            _WORD_LIST_TYPE,
        )
        num_single = len(single_words) - len(word_lists)
        ids = self._encode_words(
            pa.concat_arrays([single_words.drop_null(), word_lists.values])
        )
        ids_per_fragment = _concat_lists(
            ids,
            np.concatenate(
                [np.arange(num_single), num_single + word_lists.offsets.to_numpy()]
            ),
        )
        return _restore_order(ids_per_fragment, single_words.is_null())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        added_tokens = self._splitter.added
        added_indices = pc.index_in(words, pa.array(added_tokens, pa.string()))
        data, offsets = get_bytes_and_offsets(words.filter(added_indices.is_null()))
        symbols = data.astype(np.uint16)
        if self._marks_word_ends:
            symbols[offsets[1:] - 1] += len(BYTE_ALPHABET)
        ids, id_offsets = self._encoder.encode(symbols, offsets)
        added_ids = pa.array(zip(added_tokens.values()), pa.list_(pa.int32())).take(
            added_indices.drop_null()
        )
        all_ids = pa.concat_arrays(
            [pa.ListArray.from_arrays(id_offsets, ids), added_ids]
        )
        return _restore_order(all_ids, added_indices.is_valid())


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _restore_order(values: pa.Array, moved_to_end: pa.BooleanArray) -> pa.Array:
    """Undo a stable partition. ``moved_to_end`` flags the original positions of the values that were placed last."""
    indices = np.empty(len(values), np.int64)
    indices[pc.sort_indices(moved_to_end)] = np.arange(len(values))
    return values.take(indices)


def _build_merge_rules(model: dict) -> MergeRules:
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    alphabet = [*BYTE_ALPHABET, *(byte + suffix for byte in BYTE_ALPHABET if suffix)]
    if not vocabulary.keys() >= set(alphabet):
        raise ValueError("a vocabulary without a token for every byte is not supported")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return MergeRules([vocabulary[token] for token in alphabet], merges)
