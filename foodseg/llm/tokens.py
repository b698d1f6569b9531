"""Byte-pair encoding of whole text columns with a ``tokenizers`` file.

Most words of a corpus repeat, so a text is cut where the tokenizer itself
always cuts, each distinct piece is encoded once, and the ids are put together
by array lookups.  A piece that stays long has no such cut inside.  Its
halves, quarters and so on are encoded in parallel and joined pairwise: a
window of tokens around each join is encoded anew and grows until its first and
last token agree with what both sides already have.  Two neighbouring tokens
are right wherever they stand, so from there on everything agrees.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foodseg.llm.text import LOWER, WHITE_SPACE, gather, sums

# The split pattern under which cuts at ASCII white space, and between an ASCII
# letter and an ASCII sign, never change the ids.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Characters of an unsplit piece that are encoded at once.
LEAF_CHARS = 1000

# Text bytes encoded at once: more than other operators take, as fewer distinct pieces are looked up.
BATCH_BYTES = 4 << 20

# Distinct pieces whose ids a worker process remembers between batches.
REMEMBERED = 150_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[0x21:0x7F] = True
_SIGN &= ~_LETTER
_SIGN[ord("0") : ord("9") + 1] = False


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file, read on the driver; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does, many texts at a time."""

    def __init__(self, spec: str, leaf_chars: int = LEAF_CHARS):
        parts = json.loads(spec)
        self.tokenizer = _plain(parts)
        self.leaf_chars = leaf_chars
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        self.cuts_words = (
            {s["type"] for s in steps} == {"NFC", "Replace", "Lowercase"}
            and split.get("pattern", {}).get("Regex") == WORD_PATTERN
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in parts["added_tokens"])
        )
        bare = parts | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self.last = _plain(bare)
        self.inner = _plain(bare | {"model": parts["model"] | {"end_of_word_suffix": None}})
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.suffix = parts["model"].get("end_of_word_suffix") or ""
        self.joins_with_space = parts["decoder"] is None
        self.words = {i: w for w, i in self.tokenizer.get_vocab().items()}
        self.seen: dict[str, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (plus the end)."""
        pieces, bounds = self._pieces(data, offsets)
        coded = pieces.dictionary_encode()
        ids = self._encode_pieces(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        each = lengths[codes]
        starts = np.cumsum(lengths) - lengths
        return gather(flat, starts[codes], each), np.concatenate(([0], np.cumsum(sums(each, bounds))))

    def decode(self, ids: np.ndarray) -> str:
        """As ``Tokenizer.decode(ids, skip_special_tokens=False)``."""
        if self.joins_with_space:
            return " ".join(map(self.words.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and the first piece of each text (plus their number)."""
        whole = np.zeros(len(data), dtype=bool)  # texts that the tokenizer must see as they are
        if not self.cuts_words:
            whole[:] = True
        elif b"<|" in (raw := data.tobytes()):
            for a, b in zip(offsets, offsets[1:]):
                if any(raw.find(mark, a, b) >= 0 for mark in self.special):
                    whole[a:b] = True
        space = WHITE_SPACE[data] & ~whole
        first = ~space
        first[1:] &= (space[:-1] | _LETTER[data[:-1]] & _SIGN[data[1:]]) & ~whole[1:]
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        first &= ~space
        kept = ~space
        text = np.where(whole[kept], data[kept], LOWER[data[kept]])
        starts = np.flatnonzero(first[kept])
        bounds = np.searchsorted(np.flatnonzero(first), offsets)
        ends = np.append(starts, len(text)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(text)), bounds

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each distinct piece, packed, which spares the garbage collector millions of lists."""
        seen, tokenize = self.seen, self.tokenizer.model.tokenize
        if len(seen) > REMEMBERED:
            seen.clear()
        batch, long = [], []
        for piece in [p for p in pieces if p not in seen]:
            if not self.cuts_words or len(piece) <= self.leaf_chars or "<|" in piece:
                if self.cuts_words and piece.isalpha() and (piece.isascii() or _lower_latin(piece)):
                    run = piece if piece.isascii() else self.byte_level.pre_tokenize_str(piece)[0][0]
                    seen[piece] = array("I", [t.id for t in tokenize(run)]).tobytes()
                else:
                    batch.append(piece)
            else:
                long.append(piece)
        for i in range(0, len(batch), 10_000):
            some = batch[i : i + 10_000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                seen[piece] = array("I", found.ids).tobytes()
        for piece in long:
            seen[piece] = array("I", self._encode_long(piece)).tobytes()
        return [seen[piece] for piece in pieces]

    def _encode_long(self, piece: str) -> list[int]:
        """Ids of a piece without white space, run by run; long runs are put together from halves."""
        text = self.tokenizer.normalizer.normalize_str(piece)
        runs = [run for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return [i for run in runs for i in self.encode_run(run)]

    def encode_run(self, run: str) -> list[int]:
        """Ids of one run, which the split pattern leaves whole, by joining its separately encoded parts."""
        leaves = [run[i : i + self.leaf_chars] for i in range(0, len(run), self.leaf_chars)]
        parts = [x.tokens for x in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self.last.encode(leaves[-1], add_special_tokens=False).tokens)
        while len(parts) > 1:
            pairs = [parts[i : i + 2] for i in range(0, len(parts), 2)]
            parts = [
                self._join(*pair, ends=i == len(pairs) - 1) if len(pair) == 2 else pair[0] for i, pair in enumerate(pairs)
            ]
        return [self.tokenizer.token_to_id(t) for t in parts[0]]

    def _join(self, left: list[str], right: list[str], ends: bool) -> list[str]:
        """Tokens of both sides' text; ``ends`` where the run ends with ``right``."""
        size = 2
        while True:
            a, b = left[-size:], right[:size]
            closes = ends and size >= len(right)
            text = "".join(a + b)
            if closes:
                text = text.removesuffix(self.suffix)
            window = (self.last if closes else self.inner).encode(text, add_special_tokens=False).tokens
            if (size >= len(left) or window[0] == a[0]) and (size >= len(right) or window[-1] == b[-1]):
                return left[:-size] + window + right[size:]
            size *= 2


def _lower_latin(word: str) -> bool:
    """Whether normalising leaves the letters of ``word`` as they are."""
    return max(word) < "\u0250" and word == word.lower()


def _plain(parts: dict) -> Tokenizer:
    tokenizer = Tokenizer.from_str(json.dumps(parts))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def text_encoder(spec: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file's text."""
    return TextEncoder(spec)
