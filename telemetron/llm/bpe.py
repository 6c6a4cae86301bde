"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a byte string ends in exactly one token that fits
what stands before it. Keeping that last token for each prefix gives the encoding
of the whole string by walking back from its end. Appended bytes only add
entries, and after an edit the old entries are right again as soon as as many of
them in a row agree as the longest token has bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as Unicode has it; Python's own ``\s`` adds four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where texts are split; tokens never cross these pieces.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Whole words with the punctuation around them. Every end of a word ends a piece.
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The characters of ``SPACE``.
BLANKS = set(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))
#: Entries of each of a worker's caches; a full cache starts afresh.
CACHED = 250_000
#: Characters of texts that are encoded together, and ids that are decoded together.
TOGETHER = 1_000_000
#: Bytes of the longest pieces that are encoded together with others.
SHORT = 64


class Vocabulary:
    """Tokens by rank, with the test of which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: What ``fits`` has answered.
        self.known: dict[tuple, bool] = {}
        self._halves: dict[int, list[int]] = {}
        self._words, self._pieces = Known(), Known()

    @cached_property
    def places(self) -> ahocorasick.Automaton:
        """Finds every token of a string in one pass; bytes are written as characters of the same code."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token.decode("latin-1"), (len(token), rank))
        found.make_automaton()
        return found

    def merged(self, data: bytes, below: int | None = None) -> list[int]:
        """The plain merges: the neighbours of lowest rank, under ``below``, are joined until none can be."""
        end = len(self.tokens) if below is None else below
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, end) for a, b in zip(parts, parts[1:], strict=False)]
            lowest = min(ranks)
            if lowest >= end:
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def halves(self, token: int) -> list[int]:
        """The tokens that the last merge of a token joins: two, itself for a byte, more if merges never give it."""
        known = self._halves.get(token)
        if known is None:
            known = self._halves[token] = self.merged(self.tokens[token], token)
        return known

    def fits(self, before: int | None, token: int) -> bool:
        """Whether the two tokens' bytes together (or the token's alone) encode to just them."""
        known = self.known.get((before, token))
        if known is None:
            if len(self.known) >= CACHED:
                self.known.clear()
            known = self.known[before, token] = len(self.halves(token)) < 3 and (before is None or self._apart(before, token))
        return known

    def _apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the end of one token to the start of the next.

        Takes back the merges beside the border, the last one first. A merge across
        the border that ranks before the one taken back would have come first.
        """
        tokens, until = self.tokens, len(self.tokens)
        while self.ranks.get(tokens[left] + tokens[right], until) >= until:
            if len(tokens[right]) == 1 or (left > right and len(tokens[left]) > 1):
                if len(tokens[left]) == 1:
                    return True
                until, left = left, self.halves(left)[1]
            else:
                # Of equal merges the leftmost comes first.
                until, right = right + 1, self.halves(right)[0]
        return False

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, split into pieces first."""
        return next(self.encode_all([text]))[0]

    def encode_all(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of texts, some texts at a time: all their ids in a row, and how many each has.

        The new words of these texts are encoded together.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._words.numbers(WORDS.findall(text)))
            size += len(text)
            if size >= TOGETHER:
                yield self._joined(waiting)
                waiting, size = [], 0
        if waiting:
            yield self._joined(waiting)

    def encode_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The rows with ``ids`` in place of the texts of the last column, as many at a time as are encoded together."""
        done = 0
        for ids, counts in self.encode_all(text.as_py() for text in batch.columns[-1]):
            rows = batch.slice(done, len(counts))
            done += len(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], names=[*batch.schema.names[:-1], "ids"])

    def _joined(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as numbers of words, and how many each text has."""
        self._learn_words(*self._words.take_new())
        ids, counts = self._words.ids(np.concatenate(texts))
        before = np.cumsum([0, *counts])
        ends = np.cumsum([0, *map(len, texts)])
        self._words.tidy()
        return ids, np.diff(before[ends])

    def _learn_words(self, words: list[str], numbers: np.ndarray) -> None:
        """Encodes new words piece by piece; they often differ from known ones in punctuation alone."""
        known, pieces = self._words, self._pieces
        is_blank = np.array([word[-1] in BLANKS for word in words], bool)
        blank = [words[i] for i in np.flatnonzero(is_blank)]
        words = [word for word in words if word[-1] not in BLANKS]
        # White space is one piece. Other words have no line breaks, so these can stand between them.
        found = pieces.numbers([*blank, "\n", *_pieces().findall("\n".join(words))])
        self._learn_pieces(*pieces.take_new())
        if blank:
            known.add(numbers[is_blank], *pieces.ids(found[: len(blank)]))
        if words:
            breaks = np.flatnonzero(found[len(blank) :] == found[len(blank)])
            ids, counts = pieces.ids(np.delete(found[len(blank) :], breaks))
            known.add(numbers[~is_blank], ids, np.add.reduceat(counts, breaks - np.arange(len(breaks))))
        pieces.tidy()

    def _learn_pieces(self, pieces: list[str], numbers: np.ndarray) -> None:
        short, data = [], []
        for number, piece in zip(numbers, pieces, strict=True):
            string = piece.encode()
            if len(string) > SHORT:
                ids = self.piece(string)
                self._pieces.add(np.array([number]), np.array(ids, np.int32), np.array([len(ids)]))
            else:
                short.append(number)
                data.append(string)
        for i in range(0, len(short), 20_000):
            self._pieces.add(np.array(short[i : i + 20_000]), *self.side_by_side.encode(data[i : i + 20_000]))

    @cached_property
    def side_by_side(self) -> SideBySide:
        return SideBySide(self)

    def piece(self, data: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token as it stands is that token."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()

    @cached_property
    def by_rank(self) -> pa.Array:
        """The tokens in the order of their ranks; ranks without a token are null."""
        return pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list.

        The tokens of all lists follow each other in one buffer, so a list's bytes are
        what lies between its first and its last token.
        """
        tokens = self.by_rank.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id has no token in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        _, offsets, data = tokens.buffers()
        bounds = np.frombuffer(offsets, np.int64)[ends] if len(tokens) else ends
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
        return pc.if_else(ids.is_valid(), whole, None).cast(pa.binary())

    def decode_rows(self, batch: pa.RecordBatch, to: str) -> Iterator[pa.RecordBatch]:
        """The rows with bytes, named ``to``, in place of the ids of the last column, about ``TOGETHER`` ids at a time."""
        sizes = np.array(pc.fill_null(pc.list_value_length(batch.columns[-1]), 0), np.int64)
        cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // TOGETHER)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            rows = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], self.decode(rows.columns[-1])], names=[*batch.schema.names[:-1], to])


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [None]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Adds bytes at the end; what is known of the earlier prefixes stays."""
        self.data += more
        self.last += self._next()

    def replace(self, start: int, stop: int, by: bytes) -> int:
        """Puts ``by`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were encoded anew."""
        old, self.data = self.last[stop:], self.data[:start] + by + self.data[stop:]
        del self.last[start + 1 :]
        after, agreed = start + len(by), 0
        for token in self._next():
            end = len(self.last)
            self.last.append(token)
            agreed = agreed + 1 if end > after and token == old[end - after] else 0
            if agreed == self.vocabulary.longest:
                self.last += old[end - after + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]

    def _next(self) -> Iterator[int]:
        """The last token of each prefix longer than those known, while the caller adds them to ``last``."""
        known, fits = self.vocabulary.known, self.vocabulary.fits
        last, end = self.last, len(self.last)
        # Tokens come by their end, and a new prefix's token may begin before it.
        begin = max(0, end - self.vocabulary.longest)
        for at, (length, token) in self.vocabulary.places.iter(self.data.decode("latin-1"), begin):
            if at + 1 == end:
                before = last[end - length]
                fit = known.get((before, token))
                if fit or (fit is None and fits(before, token)):
                    yield token
                    end += 1
        if end <= len(self.data):
            raise ValueError(f"no token ends at byte {end}; the vocabulary lacks single bytes")


class Known(dict):
    """Numbers strings as they come and keeps the token ids of each."""

    def __init__(self):
        super().__init__()
        self._new: list[str] = []
        self._ids, self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, string: str) -> int:
        number = self[string] = len(self)
        self._new.append(string)
        return number

    def numbers(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, strings), np.int64, len(strings))

    def take_new(self) -> tuple[list[str], np.ndarray]:
        """The strings that came since the last call, with their numbers; their ids are to be added."""
        new, self._new = self._new, []
        more = np.zeros(len(new), np.int64)
        self._starts, self._counts = np.append(self._starts, more), np.append(self._counts, more)
        return new, np.arange(len(self) - len(new), len(self))

    def add(self, numbers: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self._starts[numbers] = len(self._ids) + np.cumsum(counts) - counts
        self._counts[numbers] = counts
        self._ids = np.append(self._ids, ids)

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of strings in a row, and how many each has."""
        counts = self._counts[numbers]
        before = np.cumsum(counts) - counts
        places = np.repeat(self._starts[numbers] - before, counts)
        return self._ids[places + np.arange(len(places))], counts

    def tidy(self) -> None:
        """Starts afresh when full; numbers given before are no longer valid."""
        if len(self) > CACHED:
            self.clear()
            self.__init__()


class SideBySide:
    """Finds the last token of each prefix as :class:`Prefixes` does, for many short strings at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = ranks = vocabulary.ranks
        self.until = len(ranks)
        self.count = max(ranks.values()) + 1
        self.size = np.zeros(self.count, np.int64)
        #: The two tokens that the last merge of each token joins.
        self.first, self.second = np.zeros((2, self.count), np.int64)
        #: Beginnings of tokens are numbered; each is known by the number of what stands before its last byte, and that byte.
        numbers, steps, whole, joined = {b"": 0}, [-1], {}, {}
        for token, rank in ranks.items():
            halves = vocabulary.halves(rank)
            self.size[rank], self.first[rank], self.second[rank] = len(token), halves[0], halves[-1]
            number = 0
            for end in range(1, len(token) + 1):
                before, number = number, numbers.setdefault(token[:end], len(steps))
                if number == len(steps):
                    steps.append(before << 8 | token[end - 1])
                left, right = ranks.get(token[:end]), ranks.get(token[end:])
                if left is not None and right is not None:
                    joined[left * self.count + right] = rank
            if len(halves) < 3:
                whole[number] = rank
        self.steps = pd.Index(steps)
        self.whole = np.full(len(steps), -1)
        self.whole[list(whole)] = list(whole.values())
        self.pairs = pd.Index(list(joined), dtype=np.int64)
        #: The last entry is for pairs that no token joins.
        self.joined = np.array([*joined.values(), self.until])

    def encode(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each string has; a string that is a token as it stands is that token."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        # One place before each string stands for its empty prefix.
        data = np.frombuffer(b"\0" + b"\0".join(strings), np.uint8)
        stops = np.cumsum(sizes + 1) - 1
        length = (np.arange(len(data)) - np.repeat(stops - sizes, sizes + 1)).astype(np.int16)
        last, longest = np.full((2, len(data)), -1)
        ends, tokens = self._places(data, length)
        order = np.argsort(length[ends], kind="stable")
        ends, tokens = ends[order], tokens[order]
        bounds = np.searchsorted(length[ends], np.arange(1, sizes.max() + 2))
        for begin, end in zip(bounds, bounds[1:], strict=False):
            at, token = ends[begin:end], tokens[begin:end]
            # Only one token fits, mostly the longest; of those that end at one place it stands last.
            longest[at] = place = np.arange(len(at))
            first = longest[at] == place
            for now in (first, ~first):
                now = np.flatnonzero(now & (last[at] < 0))
                now = now[self._apart(last[at[now] - self.size[token[now]]], token[now])]
                last[at[now]] = token[now]
        whole = np.fromiter((self.ranks.get(string, -1) for string in strings), np.int64, len(strings))
        last[stops] = np.where(whole < 0, last[stops], whole)
        used, at = np.zeros(len(data), bool), stops
        while len(at):
            used[at] = True
            at = at - self.size[last[at]]
            at = at[length[at] > 0]
        return last[used].astype(np.int32), np.diff(np.cumsum(used)[stops], prepend=0)

    def _places(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where tokens end, and which."""
        at = np.flatnonzero(length)
        number, ends, tokens = np.zeros(len(at), np.int64), [], []
        while len(at):
            number = self.steps.get_indexer(number << 8 | data[at])
            at, number = at[number >= 0], number[number >= 0]
            token = self.whole[number]
            ends.append(at[token >= 0])
            tokens.append(token[token >= 0])
            # Past a string's end lies the place before the next one.
            inside = np.append(length, 0)[at + 1] > 0
            at, number = at[inside] + 1, number[inside]
        return np.concatenate(ends), np.concatenate(tokens)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair what ``Vocabulary.fits`` says of it; -1 on the left is the start of a string."""
        apart = left < 0
        pair = np.flatnonzero(~apart)
        left, right, until = left[pair], right[pair], np.full(len(pair), self.until)
        while len(pair):
            free = self.joined[self.pairs.get_indexer(left * self.count + right)] >= until
            back = (self.size[right] == 1) | ((left > right) & (self.size[left] > 1))
            done = back & (self.size[left] == 1)
            apart[pair[free & done]] = True
            on = free & ~done
            pair, left, right, back = pair[on], left[on], right[on], back[on]
            # Of equal merges the leftmost comes first.
            until = np.where(back, left, right + 1)
            left, right = np.where(back, self.second[left], left), np.where(back, right, self.first[right])
        return apart


@lru_cache(1)
def _pieces() -> regex.Pattern:
    return regex.compile(PIECES)


@lru_cache(2)
def vocabulary(lines: bytes) -> Vocabulary:
    """From the content of a rank file: a token in base 64 and its rank on each line."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})


def _shared(df: DataFrame, rank_file: str):
    """A vocabulary has some ten thousand short lines, whatever the corpus."""
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", carry: dict | None = None
) -> DataFrame:
    """``(id, ids)``: the token ids of every whole text, with the columns of ``carry`` (name to expression over ``docs``).

    A null or empty text has no tokens. Rows are encoded one by one, so repeated
    ids or texts give repeated results; an empty table gives no rows.
    """
    lines = _shared(docs, rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines.value)
        for batch in batches:
            yield from words.encode_rows(batch)

    rest = [e.alias(n) for n, e in (carry or {}).items()]
    rows = docs.select(F.col(id_col).alias("id"), *rest, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(encoded, ", ".join([*kinds, "ids array<int>"]))


def decode_documents(encoded: DataFrame, rank_file: str, ids_col: str = "ids", to: str = "data") -> DataFrame:
    """Replaces the column of token ids by the bytes that they stand for; other columns stay. Null ids give null."""
    lines = _shared(encoded, rank_file)
    rest = [F.col(f"`{c}`") for c in encoded.columns if c != ids_col]
    rows = encoded.select(*rest, F.col(ids_col))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(lines.value)
        for batch in batches:
            yield from words.decode_rows(batch, to)

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(decoded, ", ".join([*kinds, f"`{to}` binary"]))
