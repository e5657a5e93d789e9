"""Probability of words under subword pieces, summed over every way to cut a word into pieces.

The pieces come from a public vocabulary file and stay as they are; only their weights are learned.
A word starts with a marker, as in the vocabulary. A piece weighs differently inside a word and at
its end, and the weights of pieces that open a word, and of those that go on with one, sum to one each.
So the probabilities of all possible words sum to one. Many words are handled at once: position by
position, the forward recursion adds up in log space what the pieces that end there contribute.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelspark.llm.words import Words

#: Bytes of a word in one lattice; a longer word counts as several words of at most this size.
LONGEST = 64
#: Longest piece used, in bytes, with the marker.
LONGEST_PIECE = 20
#: Words handled at once: few enough for their numbers to stay in a processor's cache.
BATCH = 4000
#: Words whose scores a scorer remembers; when there are more, it starts anew with the latest ones.
REMEMBERED = 2_000_000
#: Documents' worth of earlier belief in the vocabulary's own scores, in pieces.
PRIOR_PIECES = 2_000.0

_MARK = 32
_BASE = np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.full(LONGEST + 2, _BASE), dtype=np.uint64)
_BACK = np.cumprod(np.full(LONGEST + 2, np.uint64(pow(int(_BASE), -1, 1 << 64))), dtype=np.uint64)


@dataclass
class Pieces:
    """The vocabulary: sorted hashes, whether a piece opens words, its own score, and a table of all beginnings of pieces."""

    keys: np.ndarray
    opens: np.ndarray
    start: np.ndarray
    begun: np.ndarray
    bucket: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the piece with each key, and whether there is one. Keys are sorted, so their first bits name a bucket."""
        top = (keys >> np.uint64(44)).astype(np.int64)
        number, stop = self.bucket[top], self.bucket[top + 1]
        held = np.flatnonzero(number < stop)
        real = np.zeros(len(keys), dtype=bool)
        while len(held):
            same = self.keys[number[held]] == keys[held]
            real[held[same]] = True
            held = held[~same]
            number[held] += 1
            held = held[number[held] < stop[held]]
        return number, real

    @property
    def uniform(self) -> np.ndarray:
        """Log weights from the vocabulary's own scores alone."""
        return self.weights(np.zeros((2 * len(self.keys), 1)))

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Log weights from expected counts: one row for a piece inside a word, then one for it at the end; a column per model."""
        counts = counts + PRIOR_PIECES * np.tile(self.start, 2)[:, None] / 2
        opens = np.tile(self.opens, 2)
        total = np.where(opens[:, None], counts[opens].sum(axis=0), counts[~opens].sum(axis=0))
        return np.log(counts / total)


def read_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece model file with byte fallback; every single byte is a piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found: dict[bytes, int] = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i) or model.is_control(i) or model.is_unknown(i):
            continue
        text = model.id_to_piece(i).replace("▁", " ").encode()
        if 0 < len(text) <= LONGEST_PIECE and b" " not in text[1:]:
            found.setdefault(text, i)
    for byte in range(256):
        found.setdefault(bytes([byte]), model.get_piece_size())
    keys = np.array([_key(x) for x in found], dtype=np.uint64)
    order = np.argsort(keys)
    rank = 1.0 / (100 + np.fromiter(found.values(), float))
    begun = np.zeros(1 << 22, dtype=bool)
    begun[np.array([_key(x[:n]) >> 42 for x in found for n in range(1, len(x) + 1)])] = True
    opens = np.array([x[0] == _MARK for x in found])
    bucket = np.searchsorted((keys[order] >> np.uint64(44)).astype(np.int64), np.arange((1 << 20) + 1))
    return Pieces(keys[order], opens[order], (rank / rank.sum())[order], begun, bucket)


def _key(piece: bytes) -> int:
    data = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
    return int((data * _POWERS[: len(data)]).sum(dtype=np.uint64))


@dataclass
class Units:
    """Distinct words of some texts, and for each word of the texts the number of its distinct one."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    number: np.ndarray
    first: np.ndarray


def distinct_words(words: Words) -> Units:
    """Distinct words, those over `LONGEST` bytes in parts."""
    parts = np.maximum(1, -(-(words.ends - words.starts) // LONGEST))
    if len(parts) and parts.max() > 1:
        part = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(words.starts, parts) + part * LONGEST
        ends = np.minimum(starts + LONGEST, np.repeat(words.ends, parts))
        words = Words(words.data, starts, ends, np.concatenate([[0], np.cumsum(parts)])[words.first])
    hashes, at, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    return Units(words.starts[at], words.ends[at], hashes, number, words.first)


class Lattice:
    """All pieces that occur in the given words (`data[starts:ends]`), ready for the recursions."""

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        size = ends - starts + 1
        self.base = np.concatenate([[0], np.cumsum(size + 1)])
        place = np.arange(self.base[-1]) - np.repeat(self.base[:-1], size + 1)
        own = np.repeat(starts, size + 1) + place - 1
        byte = np.where(place == 0, _MARK, data[np.clip(own, 0, max(0, len(data) - 1))] if len(data) else _MARK)
        value = (byte.astype(np.uint64) + np.uint64(1)) * _POWERS[np.minimum(place, LONGEST)]
        total = np.concatenate([[np.uint64(0)], np.cumsum(value, dtype=np.uint64)])
        left = np.repeat(size, size + 1) - place
        at = np.flatnonzero(left > 0)
        arcs = []
        for length in range(1, LONGEST_PIECE + 1):
            at = at[left[at] >= length]
            if not len(at):
                break
            key = total[at + length] - total[at]
            shift = place[at]
            key = np.where(shift > 0, key * _BACK[shift - 1], key)
            goes_on = pieces.begun[(key >> np.uint64(42)).astype(np.int64)]
            key, at = key[goes_on], at[goes_on]
            piece, real = pieces.find(key)
            begin, piece = at[real], piece[real]
            symbol = piece + np.where(left[begin] == length, len(pieces.keys), 0)
            arcs.append((begin, begin + length, symbol, place[begin] + length, np.full(len(begin), length)))
        begin, end, symbol, stop, length = (np.concatenate(x) for x in zip(*arcs, strict=True)) if arcs else (np.empty(0, np.int64),) * 5
        group = (stop * (LONGEST_PIECE + 1) + length).astype(np.int16)
        order = np.argsort(group, kind="stable")
        self.begin, self.end, self.symbol, group = begin[order], end[order], symbol[order], group[order]
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        self.groups = list(zip([0, *cuts], [*cuts, len(group)], strict=True)) if len(group) else []

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Log probability of every beginning of every word; a column per model."""
        total = np.full((self.base[-1], weights.shape[1]), -np.inf)
        total[self.base[:-1]] = 0.0
        for a, b in self.groups:
            end = self.end[a:b]
            total[end] = np.logaddexp(total[end], total[self.begin[a:b]] + weights[self.symbol[a:b]])
        return total

    def words(self, weights: np.ndarray) -> np.ndarray:
        """Natural-log probability of every word; a column per model."""
        return self.forward(weights)[self.base[1:] - 1]

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece in words that occur `counts` times; a column per model."""
        total = self.forward(weights)
        rest = np.full_like(total, -np.inf)
        last = self.base[1:] - 1
        rest[last] = np.where(counts > 0, np.log(np.maximum(counts, 1e-300)) - total[last], -np.inf)
        found = np.zeros_like(weights)
        for a, b in reversed(self.groups):
            begin, symbol = self.begin[a:b], self.symbol[a:b]
            through = rest[self.end[a:b]] + weights[symbol]
            rest[begin] = np.logaddexp(rest[begin], through)
            uses = np.exp(through + total[begin])
            for k in range(uses.shape[1]):
                found[:, k] += np.bincount(symbol, uses[:, k], minlength=len(found))
        return found


def word_scores(pieces: Pieces, weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Natural-log probability of every given word; a column per model."""
    order = np.argsort(ends - starts, kind="stable")
    out = np.empty((len(starts), weights.shape[1]))
    for at in range(0, len(order), BATCH):
        part = order[at : at + BATCH]
        out[part] = Lattice(pieces, data, starts[part], ends[part]).words(weights)
    return out


def piece_counts(pieces: Pieces, weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expected uses of every piece; `counts` has a row per word and a column per model."""
    order = np.argsort(ends - starts, kind="stable")
    found = np.zeros_like(weights)
    for at in range(0, len(order), BATCH):
        part = order[at : at + BATCH]
        found += Lattice(pieces, data, starts[part], ends[part]).expected(weights, counts[part])
    return found


class TextScorer:
    """Natural-log probabilities of texts under fixed weights; scores of words are remembered from call to call."""

    def __init__(self, pieces: Pieces, weights: np.ndarray, most: int = REMEMBERED) -> None:
        self.pieces, self.weights, self.most = pieces, weights, most
        self.hashes, self.scores = np.empty(0, np.uint64), np.empty((0, weights.shape[1]))

    def _words(self, data: np.ndarray, units: Units) -> np.ndarray:
        at = np.searchsorted(self.hashes, units.hashes)
        new = np.ones(len(at), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != units.hashes[inside]
        scores = np.empty((len(at), self.weights.shape[1]))
        scores[~new] = self.scores[at[~new]]
        scores[new] = word_scores(self.pieces, self.weights, data, units.starts[new], units.ends[new])
        if len(self.hashes) + new.sum() <= self.most:
            self.hashes = np.insert(self.hashes, at[new], units.hashes[new])
            self.scores = np.insert(self.scores, at[new], scores[new], axis=0)
        elif len(units.hashes) <= self.most:
            self.hashes, self.scores = units.hashes, scores
        return scores

    def texts(self, words: Words) -> np.ndarray:
        """Sum over the words of every text; a column per model."""
        units = distinct_words(words)
        scores = self._words(words.data, units)[units.number]
        total = np.concatenate([np.zeros((1, self.weights.shape[1])), np.cumsum(scores, axis=0)])
        return total[units.first[1:]] - total[units.first[:-1]]
