"""Text tokenization using a `tokenizers` definition. Token ids are packed as little-endian uint32 values."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_ID_BYTES = 4

# The CLIP-family normalizer and pre-tokenizer. They drop whitespace and end a token after each run of letters.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# A plain word is a run of Latin-1 letters, which the pipeline above maps character by character, followed by any
# punctuation that cannot start a contraction or a special token.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD_PATTERN = rf"^(?P<stem>{_LETTER_PATTERN}+)(?P<marks>[!-&(-/:;?]*)$"
_MAX_BATCH_BYTES = 8 * 1024 * 1024
_STEMS_PER_CALL = 256


def encode_token_ids(text: Column, tokenizer_json: str) -> Column:
    """Encode a text as packed token ids without adding special tokens. Null is treated as empty text."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(tokenizer_json)
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy()) // _MAX_BATCH_BYTES
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            ):
                yield encoder.encode(batch[start:end].cast(pa.binary()))
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(encode, "binary")(F.coalesce(text.cast("binary"), F.lit(b"")))


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class BatchEncoder:
    """Encodes texts in batches. If the tokenizer supports word-level encoding, each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merger = None
        if _supports_word_level_encoding(json.loads(tokenizer_json)):
            # Reuse the model without its preprocessing, which dominates the cost and is a table lookup for plain letters.
            self._merger = Tokenizer(tokenizer.model)
            self._merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self._spelling = {
                code: tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(chr(code))
                )[0][0]
                for code in range(256)
                if re.fullmatch(_LETTER_PATTERN, chr(code))
            }
            suffix = tokenizer.model.end_of_word_suffix
            self._word_ends = np.array(
                [
                    token_id
                    for token, token_id in self._merger.get_vocab().items()
                    if token.endswith(suffix)
                ]
            )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        if self._merger is None:
            return self._one_by_one(texts)
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        raw_stems, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = pc.utf8_lower(raw_stems).dictionary_encode()
        remainders = (
            pc.coalesce(punctuation, words.dictionary)
            .view(pa.binary())
            .dictionary_encode()
        )
        encoded_stems = (
            self._merged(stems.dictionary).take(stems.indices).fill_null(b"")
        )
        encoded_words = pc.binary_join_element_wise(
            encoded_stems,
            self._one_by_one(remainders.dictionary).take(remainders.indices),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, encoded_words.take(words.indices)
            ),
            b"",
        )

    def _one_by_one(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array([packed(encoding.ids) for encoding in encoded], pa.binary())

    def _merged(self, stems: pa.StringArray) -> pa.BinaryArray:
        ids = []
        for start in range(0, len(stems), _STEMS_PER_CALL):
            byte_level_text = " ".join(
                stems.slice(start, _STEMS_PER_CALL).to_numpy(False)
            ).translate(self._spelling)
            ids += self._merger.encode(byte_level_text).ids
        ids = np.array(ids, "<u4")
        offsets = TOKEN_ID_BYTES * np.flatnonzero(
            np.append(True, np.isin(ids, self._word_ends))
        ).astype(np.int32)
        if len(offsets) != len(stems) + 1:
            raise ValueError("the tokenizer's vocabulary lacks a letter")
        return pa.Array.from_buffers(
            pa.binary(), len(stems), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def _supports_word_level_encoding(tokenizer_config: dict) -> bool:
    """Check whether encoding word by word is guaranteed to give the same ids, with word boundaries marked."""
    added_tokens_bracketed = all(
        re.fullmatch(r"<\S+>", token["content"])
        for token in tokenizer_config["added_tokens"]
    )
    pipeline_matches = all(
        tokenizer_config[name] == steps for name, steps in _WORD_LEVEL_PIPELINE.items()
    )
    model = tokenizer_config["model"]
    return (
        added_tokens_bracketed
        and pipeline_matches
        and bool(model.get("end_of_word_suffix"))
        and not model.get("dropout")
    )
