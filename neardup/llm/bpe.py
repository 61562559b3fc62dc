"""Byte-level BPE: token ids of whole texts, and texts from token ids.

A text is first cut into pieces (a word with its leading space, a number, a run
of symbols, a contraction, a run of white space).  Each character gets a class,
and an automaton scan over the classes of a whole batch finds the pieces; no
regular expression runs.  Within a piece the pair of neighbours with the lowest
rank merges first.  Pieces repeat, so their ids are kept under a 64-bit hash of
the piece, and the new ones of a batch are merged together in numpy.

A null text is encoded as an empty one, which has no tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.llm.scans import Automaton
from neardup.plans.context import read_table

# Pieces whose ids a Python worker remembers; it starts afresh beyond that, which changes no result.
REMEMBERED_PIECES = 2_000_000

# Character classes. The three white-space classes tell what follows: more white space or the text's
# end, or else another character, which takes a last plain space into its own piece.
LETTER, NUMBER, SYMBOL, SHORT, LONG, SPACES, LAST_SPACE, LAST_BLANK, END = range(9)
# Automaton states: what the piece that holds the previous character is.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_SPACES, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)

TEXT_END = 0x110000


def _automaton() -> tuple[Automaton, np.ndarray]:
    """The piece automaton, and whether a piece starts at a class read in a state."""
    step, starts = np.zeros((9, 8), dtype=np.uint8), np.ones((9, 8), dtype=bool)
    for cls, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (SYMBOL, IN_SYMBOLS), (SHORT, ONE_MORE),
                       (LONG, TWO_MORE), (SPACES, IN_SPACES), (LAST_SPACE, AFTER_SPACE), (LAST_BLANK, FRESH),
                       (END, FRESH)):
        step[cls] = state
    for cls in (SHORT, LONG):  # an apostrophe inside a run of symbols starts no contraction
        step[cls, [IN_SYMBOLS, AFTER_SPACE]] = IN_SYMBOLS
        starts[cls, [IN_SYMBOLS, AFTER_SPACE]] = False
    step[LETTER, TWO_MORE], step[LETTER, ONE_MORE] = ONE_MORE, FRESH
    starts[LETTER, [IN_LETTERS, AFTER_SPACE, ONE_MORE, TWO_MORE]] = False
    starts[NUMBER, [IN_NUMBERS, AFTER_SPACE]] = False
    starts[SYMBOL, [IN_SYMBOLS, AFTER_SPACE]] = False
    starts[SPACES, IN_SPACES] = False
    return Automaton(step), starts


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, SPACES or SYMBOL for each code point.

    Which code points are letters depends on the Unicode version, so the
    tokenizer library is asked once which of all code points it counts as such.
    """
    out = np.full(TEXT_END + 1, SYMBOL, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, TEXT_END)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    for cls, category in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACES, r"\s")):
        matching = tiktoken.Encoding(category, pat_str=category, mergeable_ranks=single_bytes, special_tokens={})
        members = matching.decode_bytes(matching.encode_ordinary(every)).decode("utf-8")
        out[np.frombuffer(members.encode("utf-32-le"), dtype=np.uint32)] = cls
    out[TEXT_END] = END
    return out


def codec_tables(rank_lines: bytes) -> dict[str, np.ndarray]:
    """All that encoding and decoding need, from a vocabulary's lines of base64 token and rank.

    A table maps each pair of ids to the merged token's id; a pair lies at its
    slot or at one of the next ones.
    """
    ranks = {base64.b64decode(t): int(r) for t, r in (x.split() for x in rank_lines.splitlines() if x.strip())}
    size = max(ranks.values(), default=-1) + 1
    vocabulary = [b""] * size
    for token, rank in ranks.items():
        vocabulary[rank] = token
    left = np.array([(ranks[t[:i]] * size + ranks[t[i:]], r) for t, r in ranks.items()
                     for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 2)
    bits = max(4, int(len(left) * 6).bit_length())
    keys, ids = np.full((1 << bits) + 64, -1, dtype=np.int64), np.full((1 << bits) + 64, size, dtype=np.int32)
    probes = 0
    while len(left):
        at = _slot(left[:, 0], bits) + probes
        free = np.flatnonzero(keys[at] == -1)
        _, first = np.unique(at[free], return_index=True)
        placed = free[first]
        keys[at[placed]], ids[at[placed]] = left[placed, 0], left[placed, 1]
        left = np.delete(left, placed, axis=0)
        probes += 1
    return {"classes": character_classes(), "token_bytes": np.frombuffer(b"".join(vocabulary), dtype=np.uint8),
            "token_ends": np.cumsum([len(t) for t in vocabulary]),
            "byte_ids": np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64),
            "pair_keys": keys, "pair_ids": ids, "bits": np.int64(bits), "probes": np.int64(probes)}


def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


class Codec:
    """Encoder and decoder over the tables of one vocabulary (see ``codec_tables``)."""

    def __init__(self, tables: dict[str, np.ndarray]):
        self.classes, self.byte_ids = tables["classes"], tables["byte_ids"]
        self.token_bytes, self.token_ends = tables["token_bytes"], tables["token_ends"]
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.size = len(self.token_ends)
        self.pair_keys, self.pair_ids = tables["pair_keys"], tables["pair_ids"]
        self.bits, self.probes = int(tables["bits"]), int(tables["probes"])
        self.automaton, self.piece_starts = _automaton()
        self._forget()

    def _forget(self) -> None:
        """Known pieces: sorted hashes, and where the ids of each lie in the pool."""
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_ends, self.known_sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.pool, self.pool_size = np.zeros(1 << 16, dtype=np.int32), 0

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each pair's merged token, which is its rank too; the vocabulary size if there is none."""
        keys = left * self.size + right
        slot = _slot(keys, self.bits)
        found = self.pair_keys[slot]
        out = np.where(found == keys, self.pair_ids[slot], self.size)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        for i in range(1, self.probes):
            at = slot[open_] + i
            found = self.pair_keys[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.pair_ids[at[hit]]
            open_ = open_[~hit & (found != -1)]
        return out

    def pieces(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The texts joined, start and end of every piece in it, and the number of pieces of each text."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[ends] = TEXT_END
        classes = self.classes[points]
        following = np.append(classes[1:], END)
        # Spaces before another character: the last one goes with it, or stands alone if it isn't a plain space.
        last = (classes == SPACES) & (following != SPACES) & (following != END)
        classes[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
        quotes = np.flatnonzero(points == 0x27)
        if len(quotes):
            one = points[np.minimum(quotes + 1, len(points) - 1)]
            two = points[np.minimum(quotes + 2, len(points) - 1)]
            classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
            for a, b in ("re", "ve", "ll"):
                classes[quotes[(one == ord(a)) & (two == ord(b))]] = LONG
        starts = np.flatnonzero(self.piece_starts[classes, self.automaton.states_before(classes)])
        text_ends = np.searchsorted(starts, ends)
        stops = np.delete(np.append(starts[1:], len(points)), text_ends)
        return joined, np.delete(starts, text_ends), stops, np.diff(text_ends, prepend=-1) - 1

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number of each piece's ids.

        Each round merges, in every piece, the pair of the lowest rank.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        done = [(ids[:0], piece[:0])]
        while len(ids):
            rank = np.full(len(ids), self.size, dtype=np.int64)
            rank[:-1] = np.where(piece[1:] == piece[:-1], self._merged(ids[:-1], ids[1:]), self.size)
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(ids)))
            ended = lowest == self.size
            if ended.any():
                over = np.repeat(ended, sizes)
                done.append((ids[over], piece[over]))
                ids, piece, rank = ids[~over], piece[~over], rank[~over]
                lowest, sizes = lowest[~ended], sizes[~ended]
            chosen = rank == np.repeat(lowest, sizes)
            # Of overlapping pairs (three or more equal tokens in a row) every other one merges, from the left.
            at = np.arange(len(ids))
            run_start = np.maximum.accumulate(np.where(chosen, -1, at)) if len(ids) else at
            chosen &= (at - run_start) % 2 == 1
            ids = np.where(chosen, rank, ids)
            keep = np.ones(len(ids), dtype=bool)
            keep[1:] = ~chosen[:-1]
            ids, piece = ids[keep], piece[keep]
        ids, piece = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(piece, kind="stable")].astype(np.int32), np.bincount(piece, minlength=len(pieces))

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, sizes = self.merge(pieces)
        if self.pool_size + len(ids) > len(self.pool):
            self.pool = np.append(self.pool, np.zeros(len(self.pool) + len(ids), dtype=np.int32))
        self.pool[self.pool_size: self.pool_size + len(ids)] = ids
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.known_ends = np.insert(self.known_ends, at, self.pool_size + np.cumsum(sizes))
        self.known_sizes = np.insert(self.known_sizes, at, sizes)
        self.pool_size += len(ids)

    def encode(self, column: pa.Array) -> pa.Array:
        """List array of token ids, one list per text."""
        parts = []
        for part in spans.slices(column):
            joined, starts, stops, per_text = self.pieces([t or "" for t in part.to_pylist()])
            points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            hashes, first, which = np.unique(spans.range_hashes(points, starts, stops), return_index=True,
                                             return_inverse=True)
            if len(self.known) > REMEMBERED_PIECES:
                self._forget()
            new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
            if len(new):
                cuts = zip(starts[first[new]].tolist(), stops[first[new]].tolist())
                self._learn(hashes[new], [joined[a:b].encode("utf-8", "surrogatepass") for a, b in cuts])
            at = np.searchsorted(self.known, hashes)[which]
            sizes = self.known_sizes[at]
            ends = np.append(0, np.cumsum(sizes))
            ids = self.pool[np.repeat(self.known_ends[at] - ends[1:], sizes) + np.arange(ends[-1])]
            offsets = ends[np.append(0, np.cumsum(per_text))]
            parts.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def decode(self, column: pa.Array) -> pa.Array:
        """Binary array of the bytes that each list of ids stands for; a null list gives no bytes.

        The running sum of token sizes gives each token's offset in the output.
        """
        out = []
        for part in _id_slices(column):
            lists = part.fill_null([]) if part.null_count else part
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = self.token_sizes[ids]
            offsets = np.append(0, np.cumsum(sizes))
            source = np.repeat(self.token_ends[ids] - sizes - offsets[:-1], sizes)
            data = self.token_bytes[source + np.arange(len(source))]
            bounds = lists.offsets.to_numpy().astype(np.int64)
            ends = offsets[bounds - bounds[0]]
            out.append(pa.Array.from_buffers(pa.large_binary(), len(lists), [
                None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary()))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())


def _id_slices(column: pa.Array, limit: int = 1 << 20):
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right")))
        yield column.slice(at, to - at)
        at = to


def shared_tables(spark: SparkSession, ranks_path: str) -> Broadcast:
    """The codec's tables, about 15 MB for a vocabulary of 50,000 tokens, built here and sent to the executors."""
    with open(ranks_path, "rb") as f:
        return spark.sparkContext.broadcast(codec_tables(f.read()))


def encoder(tables: Broadcast):
    """A column function: the ``array<int>`` token ids of a text column."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tables.value)
        for texts in batches:
            yield codec.encode(texts)

    return encode


def decoder(tables: Broadcast):
    """A column function: the bytes that a column of token ids stands for."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(tables.value)
        for ids in batches:
            yield codec.decode(ids)

    return decode


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.concat_ws(" ", ids.cast("array<string>"))


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the decoded bytes.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    tables = shared_tables(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read_table(spark, tables_dir, "documents").select("doc_id", encoder(tables)("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(ids_text(F.col("ids")).cast("binary"), 256).alias("ids_sha256"),
                      F.sha2(decoder(tables)("ids"), 256).alias("decoded_sha256"))
