"""Phrases of two to five words that occur together more often than their parts suggest.

Phrases are mined length by length, in each language on its own.  A phrase can
be frequent only if its parts are (the Apriori rule), so a text is kept as the
numbers of the frequent phrases that start at each of its words.  Two numbers
side by side are a candidate of the next length.  Every task counts its own
candidates, the counts are summed, and the frequent ones get numbers.  A
double-array trie, sent to all tasks, then takes every position of a batch from
its pair of numbers to the number of the longer phrase at once.

Tries are built from a bounded number of bytes.  If the frequent phrases of one
length need more, they are dealt to several tries, and the texts pass through
one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans, tries
from neardup.plans.context import read_table
from neardup.session import scratch_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# A phrase goes if a longer one that holds it occurs at least this often, in percent of its own count.
COVERED_PERCENT = 100
NO_LANGUAGE = "und"
# Bytes of the strings in one trie; its arrays take about 30 times as much.
TRIE_BYTES = 4 << 20

_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_IN_WORD = ~(_BREAKS | np.isin(np.arange(256), [0x20, 0x09]))
# Stands between words that no phrase joins.
GAP = -1


def _write(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that a lost executor doesn't repeat the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    text = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])


def _language_codes(langs: pa.Array) -> tuple[np.ndarray, pa.Array]:
    found = langs.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n`` for the words of each part of a batch."""
    for batch in batches:
        codes, names = _language_codes(batch["lang"])
        at = 0
        for part in spans.slices(batch["text"]):
            texts = spans.texts_of(part)
            data = spans.lower_ascii(texts.data)
            starts, ends, owner = spans.word_ranges(texts, _IN_WORD)
            lang = codes[at: at + len(part)][owner]
            at += len(part)
            keys = spans.mix(spans.range_hashes(data, starts, ends) + spans.mix(lang.astype(np.uint64) + np.uint64(1)))
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            yield pa.record_batch([names.take(pa.array(lang[first])), _cut(data, starts[first], ends[first]).cast(pa.string()),
                                   pa.array(counts, pa.int64())], ["lang", "word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` over ``lang, text`` rows, with A-Z in lower case."""
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """The rows, written, with consecutive numbers from 0 in the column ``id``."""
    rows = _write(df.withColumn("row", F.monotonically_increasing_id()), name)
    part = F.shiftright("row", 33)  # the lower bits hold the place in the partition
    before = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row for each partition
    number = F.col("before") + F.col("row").bitwiseAND(2**33 - 1)
    return rows.withColumn("part", part).join(F.broadcast(before), "part").withColumn("id", number.cast("int")).drop("part", "row", "before")


def _shared_tries(phrases: DataFrame, key: Column, trie_bytes: int) -> Iterator[tuple[Broadcast, bool]]:
    """A trie from ``key`` to ``id`` for each part of the phrases, and whether it is the last one."""
    rows = phrases.select(key.cast("binary").alias("key"), "id")
    parts = max(1, -(-(rows.agg(F.sum(F.length("key"))).first()[0] or 0) // trie_bytes))
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toArrow().combine_chunks()
        keys = pa.concat_arrays(own["key"].chunks) if len(own) else pa.array([], pa.binary())
        yield phrases.sparkSession.sparkContext.broadcast(tries.build(keys, own["id"].to_numpy())), part == parts - 1


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def _tidied(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """Lists without the numbers that stand alone: only neighbours can form a longer phrase."""
    same = np.zeros(len(values) + 1, dtype=bool)
    same[1:-1] = (owner[1:] == owner[:-1]) & (values[1:] != GAP) & (values[:-1] != GAP)
    useful = same[1:] | same[:-1]
    gap_before = np.zeros(len(values), dtype=bool)  # the last gap before the next useful number
    gap_before[:-1] = ~useful[:-1] & useful[1:] & (owner[1:] == owner[:-1])
    # Two useful runs may touch only across a gap, so each keeps one.
    values = np.where(useful, values, GAP)
    keep = useful | gap_before
    return _lists(values[keep], owner[keep], n)


def _number_words(trie: Broadcast, last: bool):
    """A column function of language, text and the numbers found so far: the number of each word, gaps between pieces."""

    @arrow_udf("array<int>")
    def number(langs: pa.Array, column: pa.Array, known: pa.Array) -> pa.Array:
        words = trie.value
        codes, names = _language_codes(langs)
        roots = np.array([words.walk(f"{name}\t".encode()) for name in names.to_pylist()], dtype=np.int64)
        out, at = [], 0
        for part in spans.slices(column):
            texts = spans.texts_of(part)
            data = spans.lower_ascii(texts.data)
            starts, ends, owner = spans.word_ranges(texts, _IN_WORD)
            node = roots[codes[at: at + len(part)]][owner]
            on, depth = np.arange(len(starts)), 0
            while len(on):
                node[on] = words.step(node[on], data[starts[on] + depth])
                depth += 1
                on = on[(node[on] != tries.DEAD) & (starts[on] + depth < ends[on])]
            # Pieces are told apart by the breaks before them.
            piece = np.cumsum(_BREAKS[data])[starts] if len(starts) else starts
            new = np.zeros(len(starts), dtype=np.int64)
            new[1:] = (piece[1:] != piece[:-1]) & (owner[1:] == owner[:-1])
            place = np.arange(len(starts)) + np.cumsum(new)
            size = len(starts) + int(new.sum())
            values, whose = np.full(size, GAP, dtype=np.int64), np.zeros(size, dtype=np.int64)
            whose[place] = owner
            whose[place[new == 1] - 1] = owner[new == 1]
            values[place] = words.accept[node]
            before = known.slice(at, len(part))
            if before.null_count < len(before):
                values = np.maximum(values, before.flatten().to_numpy())
            out.append((_tidied if last else _lists)(values, whose, len(part)))
            at += len(part)
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return number.asNondeterministic()  # so that the filter on its result doesn't run it again


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    return column.flatten().to_numpy().astype(np.int64), owner


def _neighbours(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values and owners, the places where two numbers stand side by side, and each pair as one number."""
    values, owner = _flat(column)
    at = np.flatnonzero((owner[1:] == owner[:-1]) & (values[1:] != GAP) & (values[:-1] != GAP))
    return values, owner, at, values[at] << 32 | values[at + 1]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(_neighbours(batch["ids"])[3], return_counts=True)
        yield pa.record_batch([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()),
                               pa.array(counts, pa.int64())], ["head", "tail", "a"])


def _pair_key() -> Column:
    """Both numbers as bytes, highest first."""
    return F.unhex(F.format_string("%08x%08x", "head", "tail"))


def _lengthen(trie: Broadcast, last: bool):
    """A column function of the current numbers and those found so far: the number of the phrase that is one word longer."""

    @arrow_udf("array<int>")
    def lengthen(column: pa.Array, known: pa.Array) -> pa.Array:
        phrases = trie.value
        values, owner, at, pairs = _neighbours(column)
        node, pair_bytes = np.full(len(at), tries.ROOT), pairs.astype(">i8").view(np.uint8).reshape(-1, 8)
        on = np.arange(len(at))
        for symbol in range(8):
            node[on] = phrases.step(node[on], pair_bytes[on, symbol])
            on = on[node[on] != tries.DEAD]
        found = np.full(len(values), GAP, dtype=np.int64)
        found[at] = phrases.accept[node]
        if known.null_count < len(known):
            found = np.maximum(found, known.flatten().to_numpy())
        return (_tidied if last else _lists)(found, owner, len(column))

    return lengthen.asNondeterministic()


def _pass_through(rows: DataFrame, phrases: DataFrame, key: Column, function: Callable, inputs: list[str], name: str,
                  trie_bytes: int) -> DataFrame:
    """``ids``: what the function finds with all tries of the phrases; rows without any are left out."""
    rows = rows.select(*inputs, F.lit(None).cast("array<int>").alias("found"))
    for trie, last in _shared_tries(phrases, key, trie_bytes):
        found = function(trie, last)(*inputs, "found")
        if last:
            rows = _write(rows.select(found.alias("ids")).where("size(ids) > 0"), name)
        else:
            rows = _write(rows.select(*inputs, found.alias("found")), f"{name}-part")
        trie.destroy()
    return rows


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 text_col: str = "text", lang_col: str = "lang", covered_percent: int = COVERED_PERCENT,
                 trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 to ``max_words`` words.

    Words are lower-cased (A-Z), and phrases don't cross ``.,;:!?`` or line ends. ``a`` is the phrase's count,
    ``n`` the language's number of words. Of the cuts into a first and a last part with counts ``l`` and ``r``, the
    one with the lowest score ``1000 a n / (l r)`` counts, the earliest of equal ones. Null texts have no words, and
    documents without a language count as ``und``. Tables without a frequent phrase give no row.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    counts = _write(word_counts(texts), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    # heads[k] counts the first k + 1 words, tails[k] what is left after k words.
    level = _numbered(counts.where(F.col("n") >= min_count).select(
        "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), F.col("n").alias("a"),
        F.array("n").alias("heads"), F.array("n").alias("tails")), "words")
    ids = _pass_through(texts, level, F.concat("lang", F.lit("\t"), "phrase"), _number_words, ["lang", "text"], "word-ids", trie_bytes)
    found = []
    for size in range(2, max_words + 1):
        pairs = ids.mapInArrow(_count_pairs, "head int, tail int, a long").groupBy("head", "tail").agg(F.sum("a").alias("a"))
        head = level.select(F.col("id").alias("head"), "lang", "phrase", F.col("heads").alias("before"))
        tail = level.select(F.col("id").alias("tail"), "last", F.col("tails").alias("after"))
        level = _numbered(pairs.where(F.col("a") >= min_count).join(head, "head").join(tail, "tail").select(
            "head", "tail", "lang", F.concat("phrase", F.lit(" "), "last").alias("phrase"), "last", "a",
            F.concat("before", F.array("a")).alias("heads"), F.concat(F.array("a"), "after").alias("tails")), f"phrases-{size}")
        found.append(level)
        if size < max_words:
            ids = _pass_through(ids, level, _pair_key(), _lengthen, ["ids"], f"phrase-ids-{size}", trie_bytes)
    return _ranked(found, totals, top, covered_percent)


def _ranked(levels: list[DataFrame], totals: DataFrame, top: int, covered_percent: int) -> DataFrame:
    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # A phrase inside a longer one is inside one with a single word more, which is at least as frequent.
            around = longer.select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("around")).groupBy("id").agg(
                F.max("around").alias("around"))
            level = level.join(around, "id", "left").where(
                F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
        kept.append(level.select("lang", "phrase", "a", "heads", "tails"))
    every = kept[0]
    for level in kept[1:]:
        every = every.union(level)
    cuts = every.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "n", F.expr("""
        transform(sequence(1, size(heads) - 1), k -> struct(
            (cast(a as decimal(19, 0)) * cast(1000 * n as decimal(19, 0)))
                div (cast(heads[k - 1] as decimal(19, 0)) * cast(tails[k] as decimal(19, 0))) as score,
            k, heads[k - 1] as l, tails[k] as r))""").alias("cuts"))
    scored = cuts.withColumn("cut", F.array_min("cuts")).select("lang", "phrase", "a", F.col("cut.l"), F.col("cut.r"), "n", F.col("cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
