"""Byte-pair encoding with a tokenization automaton (Berglund, Martens and van der Merwe, CIAA 2024).

The merges of a tokenizer are compiled once into a deterministic automaton whose arcs are labelled with tokens, and
which accepts exactly the sequences that byte-pair encoding can produce. A word is encoded by finding the one path
that spells it, so no merge is replayed for any text. Decoding emits the labels of a path's arcs.

The automaton's size depends on the vocabulary alone. It is broadcast, and texts are never shuffled.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wordtide.llm.arrays import (
    make_arrow_udf,
    concat_utf8_bytes,
    to_list_array,
    counts_to_offsets,
    broadcast_by_value,
    slice_by_bytes,
)

# A task remembers the tokens of this many short words, and then starts afresh.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 64

# The distinct words are found for this much text at a time.
_BATCH_BYTES = 1 << 22

# The key under which a node of the prefix tree holds the longest label on the way to it.
_LABEL_KEY = -1

# The letters up to U+017F that stay letters in lower case, and the punctuation that commonly follows a word.
_LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_CLOSING_MARKS = ".,;:!?"
_SPACE_AND_LETTERS = re.compile(f" [{_LATIN_LETTERS}]+")

# The first byte of U+00C0 to U+00FF. All are letters but the signs for times and division, which end in 0x97 and 0xB7.
_LATIN_1_LEAD, _DIVISION_SIGN_END = 0xC3, 0xB7

# Byte-level vocabularies write these bytes as the same code point, and all others as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class MergeAutomaton:
    """The automaton of a list of ``(left, right, merged)`` token ids, given in order of priority.

    All arcs with the same label lead to the same state, so a state is named by the token that was read last. A row
    of the transition table lists the labels that the state has *no* arc for, as the bounds of ranges of columns.
    Columns are ordered so that each merge adds a single range to a single row.
    """

    def __init__(self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]):
        lengths = dict.fromkeys(symbols, 1)
        for left, right, merged in merges:
            if merged in lengths or left not in lengths or right not in lengths:
                raise ValueError(
                    f"token {merged} must be made by one merge, of tokens that were made before it"
                )
            lengths[merged] = lengths[left] + lengths[right]
        self._symbols = list(symbols)
        self._merges = np.array(merges, np.int32)
        self._longest = max(lengths.values())
        tables = *_compile_automaton(symbols, merges), lengths
        self._tables = [
            list(map(table.get, range(max(lengths) + 1))) for table in tables
        ]

    @cached_property
    def _label_index(self) -> tuple[dict, dict[int, int | None]]:
        """The prefix tree of the labels. It is far larger than the tables, so it is built only where it is used."""
        spellings = {symbol: (symbol,) for symbol in self._symbols}
        for left, right, merged in self._merges.tolist():
            spellings[merged] = spellings[left] + spellings[right]
        _, rows, _ = self._tables
        return _build_trie(
            {
                token: spelling
                for token, spelling in spellings.items()
                if rows[token] is not None
            }
        )

    def tokens_of(self, symbols: Sequence[int]) -> list[int]:
        """The labels of the only path that spells ``symbols``.

        The longest arc is tried first, and a dead end is left by the next shorter one. As every prefix has one path
        too, no position is reached twice, and the time is linear in the word's length.
        """
        columns, rows, lengths = self._tables
        tree, shorter = self._label_index
        path: list[int] = []
        position = 0
        while ahead := symbols[position : position + self._longest]:
            node = tree
            for symbol in ahead:
                if symbol not in node:
                    break
                node = node[symbol]
            token = node[_LABEL_KEY]
            while path and bisect_right(rows[path[-1]], columns[token]) & 1:
                while (token := shorter[token]) is None:
                    token = path.pop()
                    position -= lengths[token]
            path.append(token)
            position += lengths[token]
        return path


def _compile_automaton(
    symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[dict, dict]:
    """Start from one state that accepts any symbol, and apply the gadget of each merge in turn.

    The gadget adds an arc ``merged`` beside every path ``left right``, and sends the arcs ``left`` to a copy of their
    old target that lacks ``right``. Tokens that are later grown from ``right`` only get arcs where it has one, so the
    copy lacks those as well: they take the columns just after it, newest first.
    """
    widths = dict.fromkeys([*symbols, *(merged for _, _, merged in merges)], 1)
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    columns = dict(
        zip(symbols, counts_to_offsets([widths[symbol] for symbol in symbols]).tolist())
    )
    rows = dict.fromkeys(symbols, array("H" if len(widths) < 1 << 16 else "I"))
    for left, right, merged in merges:
        low = columns[right]
        high = columns[right] + widths[right]
        widths[left] -= widths[merged]
        columns[merged] = columns[left] + widths[left]
        if left not in rows or right not in rows or bisect_right(rows[left], low) & 1:
            continue
        rows[merged], copy = rows[right], rows[left][:]
        first = bisect_left(copy, low)
        last = bisect_right(copy, high)
        copy[first:last] = array(
            copy.typecode, [low] * (first % 2 == 0) + [high] * (last % 2 == 0)
        )
        rows[left] = copy
    return columns, rows


def _build_trie(
    spellings: dict[int, tuple[int, ...]],
) -> tuple[dict, dict[int, int | None]]:
    """A tree that finds the longest label at a position, and for each label the next shorter one."""
    tree, shorter = {_LABEL_KEY: None}, {}
    for token in sorted(spellings, key=lambda token: len(spellings[token])):
        node = tree
        for symbol in spellings[token]:
            node = node.setdefault(symbol, {_LABEL_KEY: node[_LABEL_KEY]})
        shorter[token], node[_LABEL_KEY] = node[_LABEL_KEY], token
    return tree, shorter


class BpeTokenizer:
    """A ``tokenizer.json`` with a BPE model, compiled. The file is read where the job is submitted.

    Its normaliser and pre-tokeniser cut texts into words; they must not join text across the space before a word,
    which the usual ones never do. Truncation, padding and the post-processor are not applied.
    """

    def __init__(self, path: str):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = settings["model"]
        added = settings["added_tokens"]
        _check_supported(settings)
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model.pop("merges")
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        made = {merged for _, _, merged in merges}
        self.symbols = {
            label: token for label, token in vocabulary.items() if token not in made
        }
        self.automaton = MergeAutomaton(list(self.symbols.values()), merges)
        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in added}
        self.splitter_json = json.dumps(
            settings
            | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self.is_byte_level = settings["decoder"] is not None
        labels = {token: label for label, token in (vocabulary | self.added).items()}
        self.labels = pa.array(
            [labels.get(token) for token in range(max(labels) + 1)], pa.string()
        )


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"] or {"type": "ByteLevel"}
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or not settings["pre_tokenizer"]
    ):
        raise ValueError(
            "the tokenizer needs a BPE model, a pre-tokeniser, and a byte-level decoder or none"
        )
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    options += ("single_word", "lstrip", "rstrip", "normalized")
    if used := [
        name
        for name in options
        for part in (model, *settings["added_tokens"])
        if part.get(name)
    ]:
        raise ValueError(f"the tokenizer option {used[0]} is not supported")
    if any(" " in token["content"] for token in settings["added_tokens"]):
        raise ValueError("added tokens with spaces are not supported")


class _TextEncoder:
    """Encodes the texts of one task.

    Texts are cut into stretches, mostly single words, at places where the tokenizer is sure to split too. Each distinct
    stretch is encoded once, and its token ids are kept as the bytes of 32-bit integers.
    """

    def __init__(self, tokenizer: BpeTokenizer):
        splitter = Tokenizer.from_str(tokenizer.splitter_json)
        self._tokenizer = tokenizer
        self._normalise = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(tokenizer.added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._images = self._probe_letters()
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = concat_utf8_bytes(texts)
        cuts = _find_safe_split_points(data, bounds, before_marks=bool(self._images))
        stretches = pa.StringArray.from_buffers(
            len(cuts) - 1, *map(pa.py_buffer, (cuts, data))
        ).dictionary_encode()
        if len(self._cache) > _WORD_CACHE_SIZE:
            self._cache.clear()
        known = self._cache.get
        distinct = [
            known(stretch) or self._encode_stretch(stretch)
            for stretch in stretches.dictionary.to_numpy(False)
        ]
        ids = pa.array(distinct, pa.binary()).take(stretches.indices)
        ends = (
            counts_to_offsets(pc.binary_length(ids).to_numpy())[
                np.searchsorted(cuts, bounds)
            ]
            // 4
        )
        return to_list_array(np.frombuffer(ids.buffers()[2], np.int32, ends[-1]), ends)

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalise(text))]

    def _probe_letters(self) -> dict[int, str]:
        """What the splitter makes of a space and of each Latin letter, if it keeps a run of them as one word.

        Most words then need no call to the splitter, which costs as much as their encoding.
        """
        images = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN_LETTERS
        }
        images[ord(" ")] = "".join(self._words(" a")).removesuffix(images[ord("a")])
        run = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        holds = all(
            self._words(run + mark) == [run.translate(images), *self._words(mark)]
            for mark in _CLOSING_MARKS
        )
        may_hide_added = any(
            token.isalpha() or set(token) & set(_CLOSING_MARKS)
            for token in self._tokenizer.added
        )
        return images if holds and not may_hide_added else {}

    def _encode_stretch(self, stretch: str) -> bytes:
        if self._images and _SPACE_AND_LETTERS.fullmatch(stretch):
            ids = self._encode_word(stretch.translate(self._images))
        else:
            ids = []
            for number, part in enumerate(self._around_added(stretch)):
                if number % 2:
                    ids.append(self._tokenizer.added[part])
                else:
                    ids += [
                        token
                        for word in self._words(part)
                        for token in self._encode_word(word)
                    ]
        packed = array("i", ids).tobytes()
        if len(stretch) <= _MAX_CACHED_WORD_LENGTH:
            self._cache[stretch] = packed
        return packed

    def _encode_word(self, word: str) -> list[int]:
        known = self._tokenizer.symbols
        symbols = [
            known[label]
            for label in (*word[:-1], word[-1] + self._tokenizer.word_end)
            if label in known
        ]
        return self._tokenizer.automaton.tokens_of(symbols)


def _find_safe_split_points(
    data: np.ndarray, bounds: np.ndarray, before_marks: bool
) -> np.ndarray:
    """The texts' ``bounds``, the spaces before a word, and the closing marks after a Latin letter.

    In UTF-8, all white space begins with a byte up to 0x20, with 0xC2, or with 0xE1 to 0xE3.
    """
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[:-2] = (
        (data[:-1] == ord(" "))
        & (data[1:] > ord(" "))
        & (data[1:] != 0xC2)
        & (data[1:] - 0xE1 > 2)
    )
    if before_marks:
        ends_letter = is_ascii_letter[1:] | (
            (data[:-1] == _LATIN_1_LEAD) & (data[1:] | 0x20 != _DIVISION_SIGN_END)
        )
        is_cut[2:-1] |= ends_letter[:-1] & np.any(
            [data[2:] == ord(mark) for mark in _CLOSING_MARKS], axis=0
        )
    is_cut[bounds] = True
    return np.flatnonzero(is_cut).astype(np.int32)


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_ids``, the tokens of the whole ``text``, however long it or any of its words is.

    A null or empty text has no tokens. No special token is added, but one that is written out in the text is encoded
    as itself. Every row is encoded on its own, so repeated rows stay.
    """
    shared = broadcast_by_value(docs.sparkSession, tokenizer)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TextEncoder(shared.value)
        return (
            encoder.encode(texts[part])
            for texts in batches
            for part in slice_by_bytes(texts, _BATCH_BYTES)
        )

    return docs.withColumn(
        "token_ids", make_arrow_udf(encode_texts, "array<int>")("text")
    )


def decode(rows: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids`` with special tokens included.

    With a byte-level decoder, labels are turned back into bytes and anything malformed becomes U+FFFD. Without a
    decoder they are joined by spaces. Null and unknown ids are skipped, and a null or empty list gives an empty text.
    """
    labels = (
        _labels_to_bytes(tokenizer.labels)
        if tokenizer.is_byte_level
        else tokenizer.labels
    )
    shared = broadcast_by_value(rows.sparkSession, labels)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_label_paths(paths[part], shared.value)
            for paths in batches
            for part in slice_by_bytes(paths)
        )

    return rows.withColumn("decoded", make_arrow_udf(decode_ids, "string")("token_ids"))


def _labels_to_bytes(labels: pa.Array) -> pa.Array:
    """The bytes that byte-level labels stand for. An added token outside their alphabet stands for its own UTF-8."""
    others = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    alphabet = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + at): byte for at, byte in enumerate(others)
    }

    def as_bytes(label: str) -> bytes:
        return (
            bytes(map(alphabet.get, label))
            if alphabet.keys() >= set(label)
            else label.encode()
        )

    return pa.array(
        [label and as_bytes(label) for label in labels.to_pylist()], pa.binary()
    )


def _decode_label_paths(paths: pa.Array, labels: pa.Array) -> pa.Array:
    ids = paths.flatten().fill_null(-1).to_numpy()
    offsets = counts_to_offsets(paths.value_lengths().fill_null(0).to_numpy())
    emitted = labels.take(pa.array(ids, mask=(ids < 0) | (ids >= len(labels))))
    if emitted.null_count:
        offsets = counts_to_offsets(emitted.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    paths = to_list_array(emitted.drop_null(), offsets)
    if labels.type == pa.string():
        return pc.binary_join(paths, " ")
    return pa.array(
        [
            text.decode(errors="replace")
            for text in pc.binary_join(paths, b"").to_pylist()
        ],
        pa.string(),
    )
