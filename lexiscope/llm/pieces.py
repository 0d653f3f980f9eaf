"""SentencePiece encoding and decoding by a batched Viterbi search in numpy.

Words of equal length advance together, one character at a time.  At every position the substrings
that end there are looked up by hash among the sorted piece keys, and the best way to reach the
position is kept as a backpointer.  For a unigram model the best way has the highest sum of piece
scores.  For a BPE model a piece may only follow another if merging would have left exactly those
two side by side; that rule admits one segmentation, the one that merging gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from lexiscope.llm.words import UnitEncoder, numbered, text_chunks

SPACE = "▁"
BASE = 0x9E3779B97F4A7C15
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
PAIR_SLOTS = 1 << 20  # neighbours remembered by a process; a newer pair takes the slot of an older one
MOST_UNITS = 400_000  # words whose ids a process remembers
GROUP_CHARACTERS = 200_000  # characters of the words that advance together
UNKNOWN_SCORE = 10.0  # how far below the lowest score an unknown character is


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, data[at:at + size]
            at += size


def _characters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one word a row."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(len(words), -1).astype(np.uint64)


class PieceModel:
    """The vocabulary of a SentencePiece model file, with encoding of words and decoding of ids."""

    def __init__(self, data: bytes):
        pieces, kinds, scores = [], [], []
        self.kind, self.dummy_prefix = UNIGRAM, True
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append(piece.get(1, b"").decode())
                scores.append(np.frombuffer(piece.get(2, b"\0\0\0\0"), "<f4")[0])
                kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                self.dummy_prefix = bool(dict(_fields(value)).get(3, 1))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.pieces, self.scores = pieces, np.array(scores, np.float64)
        self.ids = {p: k for k, (p, kind) in enumerate(zip(pieces, kinds)) if kind in (NORMAL, USER_DEFINED)}
        self.unknown = kinds.index(2) if 2 in kinds else 0
        self.bytes = [k for k, kind in enumerate(kinds) if kind == BYTE]
        self.longest = max(map(len, self.ids), default=1)
        self.powers = np.ones(1, np.uint64)
        known = list(self.ids)
        keys = self._keys(known)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([self.ids[p] for p in known])[order]
        texts = [p.replace(SPACE, " ").encode() for p in pieces]
        for value, k in enumerate(self.bytes):
            texts[k] = bytes([value])
        self.texts = [t if kind in (NORMAL, USER_DEFINED, BYTE) else b"" for t, kind in zip(texts, kinds)]
        self.pairs, self.allowed = np.full(PAIR_SLOTS, -1, np.int64), np.zeros(PAIR_SLOTS, bool)

    def _hashes(self, characters: np.ndarray) -> np.ndarray:
        """Polynomial hashes of every prefix of each row, the empty one first."""
        hashes = np.zeros((len(characters), characters.shape[1] + 1), np.uint64)
        for k in range(characters.shape[1]):
            hashes[:, k + 1] = hashes[:, k] * np.uint64(BASE) + characters[:, k] + np.uint64(1)
        while len(self.powers) <= characters.shape[1]:
            self.powers = np.append(self.powers, self.powers[-1:] * np.uint64(BASE))
        return hashes

    def _keys(self, texts: list[str]) -> np.ndarray:
        """The hash of each text, as ``_hashes`` gives it for a substring."""
        keys, sizes = np.zeros(len(texts), np.uint64), np.array([*map(len, texts)])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            keys[rows] = self._hashes(_characters([texts[k] for k in rows]))[:, -1]
        return keys

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 where there is none."""
        slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[slot] == keys, self.key_ids[slot], -1)

    @cached_property
    def _merges(self) -> tuple[np.ndarray, ...]:
        """How merging by rank builds each piece from its characters.

        Returns the first step of each piece, whether merging ends at the piece, and for every step
        the rank of the next merge (infinite after the last), the hashes of the first and the last
        part, and the length of the first part.
        """
        starts, whole = np.zeros(len(self.pieces), np.int64), np.zeros(len(self.pieces), bool)
        ranks: list[float] = []
        heads: list[str] = []
        tails: list[str] = []
        cost = {piece: -float(self.scores[k]) for piece, k in self.ids.items()}
        for piece, k in self.ids.items():
            starts[k], parts = len(ranks), [*piece]
            while True:
                heads.append(parts[0])
                tails.append(parts[-1])
                rank, at = min(((cost.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(np.inf, 0))
                ranks.append(rank)
                if rank == np.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            whole[k] = len(parts) == 1
        texts = list({*heads, *tails})
        keys = dict(zip(texts, self._keys(texts).tolist()))
        return (starts, whole, np.array(ranks), np.array([keys[t] for t in heads], np.uint64),
                np.array([keys[t] for t in tails], np.uint64), np.array([*map(len, heads)]))

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of pieces, whether merging their characters by rank ends at exactly those two.

        Both sides merge on their own until a merge across the border comes first; then they don't.
        """
        starts, whole, ranks, heads, tails, sizes = self._merges
        apart = whole[left] & whole[right]
        open_pairs = np.flatnonzero(apart)
        a, b = starts[left[open_pairs]], starts[right[open_pairs]]
        while len(open_pairs):
            joined = self._look_up(tails[a] * self.powers[sizes[b]] + heads[b])
            across = np.where(joined >= 0, -self.scores[joined], np.inf)
            merged = (across < ranks[a]) & (across <= ranks[b])
            apart[open_pairs[merged]] = False
            going = ~merged & np.isfinite(np.minimum(ranks[a], ranks[b]))
            on_left = ranks[a] <= ranks[b]
            open_pairs, a, b = open_pairs[going], (a + on_left)[going], (b + ~on_left)[going]
        return apart

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of piece ids (-1: unknown character or start), whether the second may follow the first."""
        allowed = np.ones(len(left), bool)
        known = np.flatnonzero((left >= 0) & (right >= 0))
        pairs = left[known] * len(self.pieces) + right[known]
        slots = pairs % (PAIR_SLOTS - 1)
        new = np.unique(pairs[self.pairs[slots] != pairs])
        apart = self._stay_apart(*np.divmod(new, len(self.pieces)))
        missing = self.pairs[slots] != pairs
        allowed[known] = self.allowed[slots]
        allowed[known[missing]] = apart[np.searchsorted(new, pairs[missing])]
        # Of several new pairs for one slot the last stays, in both tables.
        _, last = np.unique((new % (PAIR_SLOTS - 1))[::-1], return_index=True)
        kept = len(new) - 1 - last
        self.pairs[new[kept] % (PAIR_SLOTS - 1)] = new[kept]
        self.allowed[new[kept] % (PAIR_SLOTS - 1)] = apart[kept]
        return allowed

    def _segment(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of words of one length; an unknown character c is -1 - ord(c)."""
        count, size = len(words), len(words[0])
        characters = _characters(words)
        hashes = self._hashes(characters)
        reach = min(size, self.longest)
        # The piece that ends at a position, by start: the longest first, the single character last.
        pieces = np.full((size + 1, count, reach), -1, np.int32)
        for length in range(1, reach + 1):
            keys = hashes[:, length:] - hashes[:, :size + 1 - length] * self.powers[length]
            pieces[length:, :, reach - length] = self._look_up(keys).T
        best = np.full((count, size + 1), -np.inf)
        best[:, 0] = 0
        back, last = np.zeros((count, size + 1), np.int64), np.full((count, size + 1), -1, np.int64)
        floor, every = self.scores.min() - UNKNOWN_SCORE, np.arange(count)
        for end in range(1, size + 1):
            first = max(0, end - reach)
            found = pieces[end][:, reach - (end - first):]
            usable = found >= 0
            usable[:, -1] = True  # a character without a piece is a step too
            rows, at = np.nonzero(usable & (best[:, first:end] > -np.inf))
            piece = found[rows, at]
            scores = best[rows, first + at]
            if self.kind == BPE:
                scores[~self._may_follow(last[rows, first + at], piece)] = -np.inf
            else:
                scores += np.where(piece >= 0, self.scores[piece], floor)
            totals = np.full(found.shape, -np.inf)
            totals[rows, at] = scores
            chosen = totals.argmax(1)
            best[:, end], back[:, end], last[:, end] = totals[every, chosen], first + chosen, found[every, chosen]
        ids, used = np.zeros((count, size), np.int64), np.zeros((count, size), bool)
        rows, end = every, np.full(count, size)
        while len(rows):
            piece = last[rows, end]
            ids[rows, end - 1] = np.where(piece >= 0, piece, -1 - characters[rows, end - 1].astype(np.int64))
            used[rows, end - 1] = True
            end = back[rows, end]
            rows, end = rows[end > 0], end[end > 0]
        ids, ends = ids[used], np.cumsum(used.sum(1)).tolist()
        flat, spell = ids.tolist(), self._spelt_out if (ids < 0).any() else list
        return (spell(flat[a:b]) for a, b in zip([0, *ends], ends))

    def encode_units(self, units: list[str]) -> Iterator[list[int]]:
        """Piece ids of each unit; characters without a piece become their bytes, or the unknown piece.

        Neighbours of one length are worked out together, so units sorted by length go fastest.
        """
        for size, group in groupby(units, len):
            words = list(group)
            step = max(1, GROUP_CHARACTERS // max(size, 1))
            for at in range(0, len(words), step):
                yield from self._segment(words[at:at + step]) if size else ([] for _ in words[at:at + step])

    def _spelt_out(self, ids: list[int]) -> list[int]:
        """``ids`` with unknown characters as their bytes, or each run of them as the unknown piece."""
        out: list[int] = []
        for i in ids:
            if i >= 0:
                out.append(i)
            elif self.bytes:
                out += [self.bytes[b] for b in chr(-1 - i).encode("utf-8", "replace")]
            elif out[-1:] != [self.unknown]:
                out.append(self.unknown)
        return out

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def _units(text: str, dummy_prefix: bool) -> list[str]:
    """Words with the spaces before them, spaces as ``SPACE``, cut at line ends.

    No piece has a space after another character, and none has a line end, so none spans two units.
    """
    if not text:
        return []
    units: list[str] = []
    for k, line in enumerate((" " * dummy_prefix + text).split("\n")):
        if k:
            units.append("\n")
        spaces = ""
        for word in line.replace(SPACE, " ").split(" "):
            if word:
                units.append(spaces + word)
                spaces = SPACE
            else:
                spaces += SPACE
        if len(spaces) > 1 or not line.strip(" "):
            units.append(spaces[:-1])
    return [u for u in units if u]


@lru_cache(maxsize=1)
def _model(data: bytes) -> tuple[PieceModel, UnitEncoder]:
    """The model and its encoder, kept by the worker process for its next tasks."""
    model = PieceModel(data)
    return model, UnitEncoder(model.encode_units, MOST_UNITS)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (text, ...) with ``piece_ids``, the ids of its text, in place of ``text``.

    ``model`` is the content of a SentencePiece model file whose normaliser keeps texts as they are.
    A null or empty text has no ids.  Equal texts get equal ids.
    """
    kept = [c for c in docs.columns if c not in ("text", "piece_ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = _model(model)
        for chunk in text_chunks(batches):
            units = pa.array([_units(t, pieces.dummy_prefix) for t in chunk.column("text").to_pylist()], pa.list_(pa.string()))
            ids, offsets = encoder.join(*numbered(units))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(chunk.column(c) for c in kept), column], [*kept, "piece_ids"])

    schema = docs.select(*kept).schema.add("piece_ids", ArrayType(IntegerType()))
    return docs.select(*kept, "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (piece_ids, ...) with its ``text`` added; null or no ids give an empty text."""
    kept = [c for c in encoded.columns if c != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = _model(model)
        for batch in batches:
            ids = batch.column("piece_ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [pieces.decode(values[a:b]) if b > a else "" for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return encoded.select(*kept).mapInArrow(decode, encoded.select(*kept).schema.add("text", "string"))
