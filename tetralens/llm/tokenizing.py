"""BPE encoding with a word-level cache to avoid tokenizing the same word repeatedly."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tetralens.llm.batches import sizes_to_offsets, concat_ranges
from tetralens.llm.hashes import PADDING_BYTES, hash_spans

# Each worker's cache (about 70 MB) is reset at a load factor of 2/3 or when its id buffer is full.
CACHE_SLOTS = 2**21
CACHE_IDS = 2**23

_PLAIN_WORD_RE = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_DELIMITERS = b' \n!"#$%&()*+,.:;=?@'
_IS_DELIMITER = bytes(value in _DELIMITERS for value in range(256))
_NO_CUT, _CUT_BEFORE_SPACE, _CUT_BEFORE_STOP = range(3)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Common pre-tokenizers always split between a visible character and a space, and between a
    letter and a line break or punctuation mark. Texts are split at these boundaries, and the token
    ids of each piece are cached. Other tokenizer configurations fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.cuts_words = _supports_word_splitting(self._tokenizer)
        self._cache = _PieceCache(CACHE_SLOTS, CACHE_IDS)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        normalizers = _get_component_steps(self._tokenizer.normalizer, "normalizers")
        self._ignores_case = self.cuts_words and {"type": "Lowercase"} in normalizers
        self._letters = (
            _build_normalized_char_map(self._tokenizer) if self.cuts_words else None
        )

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated uint32 ids, with ``end_id`` after each text, and per-text offsets."""
        buffer = b"".join([*texts, bytes(PADDING_BYTES)])
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(buffer), bool)
        is_boundary[text_offsets] = is_boundary[
            _find_word_boundaries(buffer) if self.cuts_words else []
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        slots = self._slots_of(buffer, boundaries[:-1], boundaries[1:])
        starts, sizes = self._cache.spans.take(slots, axis=0).T
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]
        ids = np.insert(
            self._cache.ids.take(concat_ranges(starts, sizes)), offsets[1:], end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _slots_of(
        self, buffer: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if not self._cache.has_room(len(starts)):
            slots = max(CACHE_SLOTS, 2 ** (len(starts).bit_length() + 1))
            self._cache = _PieceCache(slots, CACHE_IDS)
        slots, misses = self._cache.claim(
            hash_spans(self._spelling(buffer), starts, ends)
        )
        spans = zip(starts[misses].tolist(), ends[misses].tolist(), strict=True)
        pieces = [buffer[start:end].decode(errors="replace") for start, end in spans]
        self._cache.store(slots[misses], *self._tokenize(pieces))
        return slots

    def _spelling(self, buffer: bytes) -> bytes:
        """Return the bytes used for cache keys, lowercased if case cannot affect the token ids.

        Case matters in added tokens, and may matter before a combining accent (lead byte 0xCC).
        """
        if not self._ignores_case or b"\xcc" in buffer:
            return buffer
        lowercased = buffer.lower()
        return (
            buffer
            if any(token in lowercased for token in self._added_tokens)
            else lowercased
        )

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each piece.

        A plain word is a single pre-token, so it goes directly to the model at a third of the cost.
        """
        model = self._tokenizer.model
        char_map = self._letters
        ids = []
        sizes = []
        for piece in pieces:
            if char_map and _PLAIN_WORD_RE.fullmatch(piece):
                piece_ids = [
                    token.id for token in model.tokenize(piece.translate(char_map))
                ]
            else:
                piece_ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            ids += piece_ids
            sizes.append(len(piece_ids))
        return np.array(ids, "<u4"), np.array(sizes, np.int64)


class _PieceCache:
    """Linear-probing hash table that maps a piece's hash to the span of its token ids."""

    def __init__(self, num_slots: int, max_ids: int) -> None:
        self._hashes = np.zeros(num_slots, np.uint64)
        self.spans = np.zeros((num_slots, 2), np.int32)
        self.ids = np.zeros(max_ids, "<u4")
        self._max_ids = max_ids
        self._claimed = 0
        self._stored = 0
        self._id_count = 0

    def has_room(self, num_pieces: int) -> bool:
        """Return whether ``num_pieces`` more entries fit.

        Always False after a failure between ``claim`` and ``store``.
        """
        fits = 3 * (self._claimed + num_pieces) <= 2 * len(self._hashes)
        return fits and self._id_count < self._max_ids and self._claimed == self._stored

    def claim(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or allocate each hash's slot; return the slots and one index per distinct miss."""
        slot_mask = len(self._hashes) - 1
        hashes = np.maximum(hashes, np.uint64(1))
        slots = hashes.view(np.int64) & slot_mask
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        misses = [pending[:0]]
        while len(pending):
            at_free_slot = pending[self._hashes[slots[pending]] == 0]
            inserted = at_free_slot[
                np.unique(slots[at_free_slot], return_index=True)[1]
            ]
            self._claimed += len(inserted)
            self._hashes[slots[inserted]] = hashes[inserted]
            misses.append(inserted)
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots, np.concatenate(misses)

    def store(self, slots: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Store the token ids for newly claimed slots."""
        start, self._id_count = self._id_count, self._id_count + len(ids)
        if self._id_count > len(self.ids):
            self.ids = np.resize(self.ids, self._id_count)
        self.ids[start : self._id_count] = ids
        self.spans[slots] = np.column_stack(
            [start + sizes_to_offsets(sizes)[:-1], sizes]
        )
        self._stored += len(slots)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a getter for the worker-local encoder.

    Executors don't need access to the file. A worker reuses its encoder across tasks and releases
    it when it runs a task that doesn't use the broadcast.
    """
    broadcast = spark.sparkContext.broadcast(
        _TokenizerDefinition(Path(tokenizer_file).read_text("utf-8"))
    )
    return lambda: broadcast.value.encoder


@dataclass
class _TokenizerDefinition:
    text: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.text)


def _find_word_boundaries(buffer: bytes) -> np.ndarray:
    candidates = np.flatnonzero(
        np.frombuffer(buffer.translate(_IS_DELIMITER), bool, offset=2)
    )
    preceding_bytes = np.ndarray(len(buffer) - 1, ">u2", buffer, strides=(1,))[
        candidates
    ]
    is_space = np.frombuffer(buffer, np.uint8, offset=2)[candidates] == ord(" ")
    return (
        candidates[
            _build_boundary_table().take(preceding_bytes) + is_space >= _CUT_BEFORE_STOP
        ]
        + 2
    )


@cache
def _build_boundary_table() -> np.ndarray:
    """Map a piece's last two bytes to the class of delimiters that it is safe to split before."""
    table = np.full((256, 256), _NO_CUT, np.uint8)
    table[:, ord("!") : ord("~") + 1] = table[0x80:, 0x80:0xC0] = _CUT_BEFORE_SPACE
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *leading_bytes, last_byte = character.encode()
        suffix = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace():
            table[suffix] = _NO_CUT
        elif len(leading_bytes) <= 1 and character.lower().isalpha():
            table[suffix] = _CUT_BEFORE_STOP
    return table


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether splitting at ``_find_word_boundaries`` is known to preserve the token ids."""
    first, *rest = _get_component_steps(tokenizer.pre_tokenizer, "pretokenizers") or [
        {}
    ]
    uses_word_pattern = (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and first["behavior"] == "Removed"
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return bool(
        (first.get("use_regex") or uses_word_pattern)
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in (first, *rest))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(tokenizer.normalizer, "normalizers")
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.search(b"[" + _DELIMITERS + b"]", token.content.encode())
            for token in added_tokens
        )
    )


def _build_normalized_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word character to its form after normalization and pre-tokenization."""
    words = filter(_PLAIN_WORD_RE.fullmatch, (f"{chr(code)}a" for code in range(256)))
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(word[0]): pre_tokenize(normalize(word))[0][0].removesuffix("a")
        for word in words
    }


def _get_component_steps(component: object, sequence_key: str) -> list[dict]:
    if component is None:
        return []
    state = json.loads(component.__getstate__())
    return state.get(sequence_key, [state])
