"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Both are narrow transformations with no shuffle. The vocabulary is serialized with the tasks and is about
the size of its file. Within a batch, each distinct word is pre-tokenized and merged only once.
"""

import json
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import pre_tokenizers

from tallybook.llm.batches import sizes_to_offsets, slice_by_size, slice_texts_by_size
from tallybook.llm.expressions import WHITESPACE_CHARS, text_or_empty
from tallybook.llm.merge_tree import PAD_TOKEN, Merges, merge_pieces
from tallybook.llm.rows import with_struct_fields

# Splits text into pieces (pre-tokens) for byte-level BPE. Merges never cross a piece boundary.
PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Character classes inferred from the first byte. VISIBLE and above are never whitespace.
UNKNOWN, SPACE, BREAK, VISIBLE, OTHER_ASCII, LETTER = range(6)
# Larger chunks benefit more from word deduplication but use more memory.
ENCODE_PART_BYTES = 6 << 20
DECODE_PART_TOKENS = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``spellings`` maps token ids to bytes and ``byte_ids`` maps single bytes to ids."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: Mapping[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE from a ``tokenizer.json`` file. Raise ``ValueError`` for other types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE without normalisation or affixes"
            )
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {i: token.encode() for token, i in special_ids.items()}
        id_to_bytes |= {
            i: t.translate(char_to_byte).encode("latin-1")
            for t, i in ids.items()
            if i not in id_to_bytes
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ids[char] for char in alphabet]),
            merges=Merges.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            special_ids=special_ids,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncating, padding or adding special tokens.

    Null or empty text produces no tokens. A special token that appears in the text is encoded as its id.
    Ties in merge rank go to the leftmost pair. Duplicate rows are preserved, empty input gives empty
    output, and output columns overwrite input columns of the same name.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary)

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    id_to_bytes = vocabulary.spellings

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(
                pc.list_value_length(id_lists), DECODE_PART_TOKENS
            ):
                yield _decode_lists(id_lists[chunk], id_to_bytes)

    return docs.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            fields = {
                "token_ids": ids,
                "decoded": _decode_lists(ids, vocabulary.spellings),
            }
            yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(docs, round_trip_udf(make_valid_utf8(text_or_empty())))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    for texts in batches:
        for chunk in slice_texts_by_size(texts, ENCODE_PART_BYTES):
            yield _encode_texts(texts[chunk], vocabulary)


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data = _to_byte_array(texts)
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    word_offsets = _find_word_boundaries(data, text_offsets, vocabulary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    pieces = _pretokenize_words(words.dictionary.cast(pa.string()), vocabulary)
    ids_by_word = _concat_lists(
        _apply_merges(pieces.flatten(), vocabulary), pieces.offsets.to_numpy()
    )
    return _concat_lists(
        ids_by_word.take(words.indices), np.searchsorted(word_offsets, text_offsets)
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Use byte classes to find offsets where text can be split without changing its pre-tokenization."""
    byte_classes = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)[
        data
    ]
    for token in vocabulary.special_ids:
        for match in regex.finditer(
            regex.escape(token.encode()), data.data, overlapped=True
        ):
            byte_classes[slice(*match.span())] = UNKNOWN
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        ((current == SPACE) & (following >= VISIBLE))
        | ((previous == LETTER) & (current == OTHER_ASCII))
        | ((previous >= OTHER_ASCII) & (current == BREAK))
    )
    is_boundary[2:-1] |= (
        (previous >= OTHER_ASCII) & (current == BREAK) & (following >= VISIBLE)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return UNKNOWN if byte in WHITESPACE_LEAD_BYTES else VISIBLE
    if chr(byte) in WHITESPACE_CHARS:
        return SPACE if chr(byte) == " " else BREAK
    return LETTER if chr(byte).isalpha() else OTHER_ASCII


def _pretokenize_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split each word into pieces. Most words are a single piece, which a vectorized Arrow check detects."""
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    reference_pretokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def split(segment: str) -> list[str]:
        if segment in vocabulary.special_ids:
            return [segment]
        if segment.isascii() or "Cn" not in map(unicodedata.category, segment):
            return PRETOKENIZER_PATTERN.findall(segment)
        # Regex engines disagree on recently assigned code points, so fall back to the reference pre-tokenizer.
        return [
            segment[start:end]
            for _, (start, end) in reference_pretokenizer.pre_tokenize_str(segment)
        ]

    split_indices = np.flatnonzero(
        pc.invert(pc.match_substring_regex(words, r"^ ?\p{L}+$"))
    )
    pieces = [
        list(chain(*map(split, special_pattern.split(word))))
        for word in words.take(split_indices).to_pylist()
    ]
    row_indices = np.arange(len(words))
    row_indices[split_indices] = len(words) + np.arange(len(split_indices))
    unsplit = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
    return pa.concat_arrays([unsplit, pa.array(pieces, unsplit.type)]).take(row_indices)


def _apply_merges(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    sizes = pc.binary_length(pieces).to_numpy()
    symbols = vocabulary.byte_ids[_to_byte_array(pieces)]
    offsets = sizes_to_offsets(sizes)
    is_special = pc.is_in(pieces, pa.array(list(vocabulary.special_ids), pa.string()))
    for i in np.flatnonzero(is_special.to_numpy(zero_copy_only=False)):
        symbols[offsets[i] : offsets[i + 1]] = PAD_TOKEN
        symbols[offsets[i]] = vocabulary.special_ids[pieces[i].as_py()]
    return merge_pieces(symbols, sizes, vocabulary.merges)


def _decode_lists(id_lists: pa.Array, id_to_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = id_to_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_bytes)))
    ).fill_null(b"")
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    text_bytes = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[bounds], lists.values)


def _to_byte_array(strings: pa.Array) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 as itself, the rest in order from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not (
            pretokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(map(model.get, unsupported))
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )
