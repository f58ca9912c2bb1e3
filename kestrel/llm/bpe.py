"""Byte-level BPE encoding as a lazily built finite-state transducer, and streaming decoding.

An encoding is the right one exactly when every token encodes to itself and every two
neighbouring tokens are what merging gives for their joined bytes. So each prefix of a word has
one last token, found from the prefixes before it. The transducer reads a word byte by byte and
keeps only the bytes whose tokens a later byte can still change; that pending part is never longer
than the longest token. States are built when a step is needed for the second time, and shared by all words.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits text into contractions, words, numbers, symbols and white space, each with its leading space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Rank of a pair that is never merged.
NEVER = 1 << 60
WIDE_SPACE = regex.compile(r"\p{White_Space}{2,}")
# States and words kept per process; older ones are dropped and rebuilt as needed.
MAX_STATES = 200_000
MAX_WORDS = 300_000
MAX_PAIRS = 600_000
# Bytes from which on a word builds its states at once, since it repeats them itself.
LONG_WORD = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 token and id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(parts: list, rank_of) -> list:
    """Join the neighbouring pair of lowest rank, leftmost first, until no pair has a rank below ``NEVER``."""
    ranks = [*map(rank_of, parts, parts[1:]), NEVER]
    while (best := min(ranks)) < NEVER:
        i = ranks.index(best)
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        if i + 1 < len(parts):
            ranks[i] = rank_of(parts[i], parts[i + 1])
        if i:
            ranks[i - 1] = rank_of(parts[i - 1], parts[i])
    return parts


class _State(dict):
    """Byte -> (next state, tokens emitted), with what the pending bytes determine so far.

    ``last[i]`` is the last token of the first i pending bytes (for i = 0 the one emitted before
    them), ``cuts[i]`` the set (as bits) of token boundaries up to i, and ``open`` the starts from
    which a token may still grow, each with its place in the tree of tokens.
    """

    __slots__ = ("pending", "last", "cuts", "open")


class Transducer:
    """Encodes words (pieces of the split pattern) to token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[bytes, tuple[bytes, ...]] = {}
        # The tree of tokens: (node << 8 | byte) -> node, the token that ends at a node, and whether longer ones pass it.
        self.arcs: dict[int, int] = {}
        self.ends: list[int | None] = [None]
        self.grows = [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.grows[node] = True
                arc = node << 8 | byte
                node = self.arcs.get(arc)
                if node is None:
                    node = self.arcs[arc] = len(self.ends)
                    self.ends.append(None)
                    self.grows.append(False)
            self.ends[node] = rank
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        # What is known of token pairs outlives the states, up to a limit of its own.
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        self.states: dict[tuple[int | None, bytes], _State] = {}
        self.start = self._state(b"", (None,), (1,), ((0, 0),))

    def _state(self, pending, last, cuts, starts) -> _State:
        key = last[0], pending
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = _State()
            found.pending, found.last, found.cuts, found.open = pending, last, cuts, starts
        return found

    def _halves(self, token: bytes) -> tuple[bytes, ...]:
        """The parts of a token before its last merge: two, or one if no merge makes it."""
        found = self.halves.get(token)
        if found is None:
            own, rank = self.ranks[token], self.ranks.get
            earlier = lambda a, b: r if (r := rank(a + b, NEVER)) < own else NEVER
            found = self.halves[token] = tuple(merge([token[i : i + 1] for i in range(len(token))], earlier))
        return found

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether merging the joined bytes keeps these two tokens (or makes this one, at the start).

        Undoes the merges on both sides of the boundary, the latest first, and looks for a merge
        across it that would have come earlier than the one undone.
        """
        right = self.tokens[token]
        return len(self._halves(right)) <= 2 and (before is None or not self._crossed(self.tokens[before], right))

    def _crossed(self, left: bytes, right: bytes) -> bool:
        rank, limit = self.ranks, None
        while True:
            across = rank.get(left + right)
            if across is not None and (limit is None or across < limit):
                return True
            if len(left) == 1 and len(right) == 1:
                return False
            # Equal ranks merge from the left, so a merge across comes before an equal one on the right.
            if len(right) == 1 or len(left) > 1 and rank[left] > rank[right]:
                limit, left = rank[left], self._halves(left)[-1]
            else:
                limit, right = rank[right] + 1, self._halves(right)[0]

    def _step(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        last, cuts, arcs, pairs = state.last, state.cuts, self.arcs, self.pairs
        end, newest, starts = len(last), None, []
        # What every later token's boundaries have in common is certain.
        fixed = -1
        for start, node in state.open:
            node = arcs.get(node << 8 | byte)
            if node is None:
                continue
            if newest is None and (token := self.ends[node]) is not None:
                pair = last[start], token
                follows = pairs.get(pair)
                if follows is None:
                    follows = pairs[pair] = self._follows(*pair)
                if follows:
                    newest, bounds = token, cuts[start] | 1 << end
            # A later token starts at the end or where the rest still begins some longer token.
            if self.grows[node]:
                starts.append((start, node))
                fixed &= cuts[start]
        if newest is None:
            raise ValueError("the vocabulary lacks a single byte")
        starts.append((end, 0))
        text, last, cuts, out = state.pending + bytes((byte,)), (*last, newest), (*cuts, bounds), ()
        cut = (fixed & bounds).bit_length() - 1
        if cut:
            out = self._tokens(last, cut)
            text, last, cuts = text[cut:], last[cut:], tuple([c >> cut for c in cuts[cut:]])
            starts = [(s - cut, node) for s, node in starts]
        found = state[byte] = self._state(text, last, cuts, starts), out
        return found

    def _finish(self, state: _State, data: bytes) -> list[int]:
        """Tokens of the state's pending bytes and ``data``, the rest of a word, without building states."""
        arcs, ends, grows, pairs = self.arcs, self.ends, self.grows, self.pairs
        last, starts = list(state.last), state.open
        for byte in data:
            newest, going = None, []
            for start, node in starts:
                node = arcs.get(node << 8 | byte)
                if node is None:
                    continue
                if newest is None and (token := ends[node]) is not None:
                    pair = last[start], token
                    follows = pairs.get(pair)
                    if follows is None:
                        follows = pairs[pair] = self._follows(*pair)
                    if follows:
                        newest = token
                if grows[node]:
                    going.append((start, node))
            if newest is None:
                raise ValueError("the vocabulary lacks a single byte")
            going.append((len(last), 0))
            last.append(newest)
            starts = going
        return list(self._tokens(last, len(last) - 1))

    def _tokens(self, last: tuple[int | None, ...], end: int) -> tuple[int, ...]:
        out = []
        while end:
            out.append(last[end])
            end -= len(self.tokens[last[end]])
        return tuple(out[::-1])

    def word(self, data: bytes) -> list[int]:
        """Token ids of one word, each taken as soon as later bytes cannot change it.

        A word that is itself a token stays whole.
        """
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self.reset()
        state, ids = self.start, []
        for place, byte in enumerate(data):
            step = state.get(byte)
            if step is None:
                # Most steps are needed once. So the first time only leaves a mark, the second builds a state.
                if byte not in state and len(data) <= LONG_WORD:
                    state[byte] = None
                    return ids + self._finish(state, data[place:])
                step = self._step(state, byte)
            state, out = step
            if out:
                ids += out
        ids += self._tokens(state.last, len(state.pending))
        return ids


class Recent(dict):
    """Key -> value of ``make``, for the keys used lately: two generations of at most ``size`` keys."""

    def __init__(self, make, size: int = MAX_WORDS):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found

    def __reduce__(self):
        return Recent, (self.make, self.size)


class Codec:
    """Encodes whole texts to packed little-endian 32-bit ids and decodes them again.

    Where a single space stands between two other characters that are no white space, the split
    pattern always starts a new piece. So texts are cut there first, and each chunk is looked up.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern)
        self.tokens = self.transducer.tokens
        self.chunks = Recent(self._chunk)
        self.spaced = Recent(lambda chunk: self._chunk(" " + chunk))

    def _chunk(self, chunk: str) -> bytes:
        word, letters = self.transducer.word, chunk[1:] if chunk[:1] == " " else chunk
        # Plain letters, with or without a space before them, are always one piece.
        pieces = (chunk,) if letters.isascii() and letters.isalpha() else self.split.findall(chunk)
        ids = [i for piece in pieces for i in word(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        out, start = [], 0
        for run in WIDE_SPACE.finditer(text):
            # All of a run but its last character is one piece, unless the text ends with it.
            end = run.end() - (run.end() < len(text))
            out += self._line(text[start : run.start()])
            out.append(self._chunk(text[run.start() : end]))
            start = end
        return b"".join(out + self._line(text[start:]))

    def _line(self, text: str) -> list[bytes]:
        first, *rest = text.split(" ")
        return [self.chunks[first], *map(self.spaced.__getitem__, rest)]

    def decode_bytes(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes certain: bytes of an unfinished character wait for the next token."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if piece := machine.decode(self.tokens[i]):
                yield piece
        if piece := machine.decode(b"", final=True):
            yield piece


@lru_cache(maxsize=2)
def codec(path: str, pattern: str = SPLIT_PATTERN) -> Codec:
    """One codec per process and vocabulary file."""
    return Codec(read_ranks(path), pattern)


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Each row's id, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).

    ``vocabulary`` is the path of a rank file that every executor can open. ``round_trip`` adds
    ``decoded``, the bytes that the ids decode to. A null or empty text has no tokens; repeated
    rows are encoded each; other columns are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, ids binary"
    schema += ", decoded binary" if round_trip else ""

    def encode(batches):
        own = codec(vocabulary)
        for batch in batches:
            for part in pieces(batch):
                packed = [own.encode(text or "") for text in part.column("text").to_pylist()]
                columns = [part.column("id"), pa.array([len(p) // 4 for p in packed], pa.int64())]
                columns.append(pa.array(packed, pa.binary()))
                if round_trip:
                    columns.append(pa.array(map(own.decode_bytes, packed), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"][: len(columns)])

    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def pieces(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """A batch in slices, so that a task holds the results of few texts at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
