import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from neardup.functions import minhash
from neardup.functions import text as tx
from neardup.operators.signatures import minhash_signatures
from tests import brute_force as ref

# Tokens and 5-shingles of small texts with separators at the edges and inside.
TOKEN_CASES = [
    ("", [""], [""]),
    ("  ", [], []),
    ("a", ["a"], ["a"]),
    (" a b", ["", "a", "b"], [" a b"]),
    ("a b ", ["a", "b"], ["a b"]),
    ("\na  b\tc\n", ["", "a", "b", "c"], [" a b c"]),
    ("a\x0bb", ["a", "b"], ["a b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("a b c d e f", list("abcdef"), ["a b c d e", "b c d e f"]),
    ("a a a a a a a", ["a"] * 7, ["a a a a a"] * 3),
    ("a\r\nb  c\x0c", ["a", "b", "c"], ["a b c"]),
]

# First, second and last default signature positions of one-shingle texts.
SIGNATURE_VALUES = {
    "": (-871541811, 1558924552, -962516516),
    "a": (-421461367, 1501267068, -346501178),
    "ab": (810406479, -721448589, 106777005),
    "abc": (-797352931, -821992386, 1632955293),
    "abcd": (-1451817656, -1443148751, 647730162),
    "a b c d e": (-19549481, -971127534, -849446566),
    "größe": (-197924088, 900395047, -1035348359),
    "x\U0001F600": (883962878, 924554506, 2078191391),
}


def test_tokens_and_shingles(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES] + [(None,)], "text string")
    rows = df.select(tx.tokens("text").alias("t"), tx.shingles("text", 5).alias("s"),
                     tx.token_count("text").alias("nt"), tx.shingle_count("text", 5).alias("ns")).collect()
    for (text, toks, sh), r in zip(TOKEN_CASES, rows):
        assert r.t == toks, text
        assert r.s == sh, text
        assert r.nt == len(toks) and r.ns == len(sh)
    assert rows[-1].t is None and rows[-1].s is None


def test_shingles_match_python_on_random_texts(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "ß", " ", "  ", "\t", "\n", "\x0b", "\r\n", "\xa0", "😀", "x", "\u2028", "\x85", "\x0c"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for k in (1, 2, 5):
        got = [r.s for r in df.select(tx.shingles("text", k).alias("s")).collect()]
        assert got == [ref.shingles(t, k) for t in texts]


def test_kernel_matches_fixture_values():
    arr = pa.array(list(SIGNATURE_VALUES) + [None])
    sigs = minhash.signatures_of_array(arr, 5, 100, 5).to_pylist()
    for text, row in zip(SIGNATURE_VALUES, sigs):
        assert (row[0], row[1], row[99]) == SIGNATURE_VALUES[text]
    assert sigs[-1] is None
    assert minhash.signatures_of_array(pa.array(["a b c d e f"]), 5, 4, 5).to_pylist() == [
        [-805755668, -971127534, -154700190, -2039178944]]


def test_kernel_matches_textbook_murmur(monkeypatch):
    rng = random.Random(3)
    pieces = ["a", "bb", "ccc", "dddd", "é", "😀", "£", "zz9"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    got = minhash.signatures_of_array(pa.array(texts), 3, 16, 11).to_pylist()
    assert got == [ref.signature(t, 3, 16, 11) for t in texts]
    # Slicing a large batch must not change anything.
    monkeypatch.setattr(minhash, "SLICE_BYTES", 40)
    assert minhash.signatures_of_array(pa.array(texts), 3, 16, 11).to_pylist() == got
    for s in [b"", b"a", b"abcd", b"abcde", "größe".encode()]:
        for seed in (0, 5, 104):
            assert minhash.murmur3_32(s, seed) == ref.murmur3_32(s, seed)


def test_signature_column_uses_raw_text(spark):
    texts = ["  lead in  word", "Tail\t\n", "x" * 50, "   ", "", "one two three four five six"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "doc_id string, text string")
    rows = {r.doc_id: r.signature for r in minhash_signatures(df).collect()}
    for i, t in enumerate(texts):
        assert rows[str(i)] == ref.signature(t)


def test_invalid_parameters():
    with pytest.raises(ValueError):
        tx.shingle_pattern(0)
    assert np.array_equal(minhash._TAIL_MASK, np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], dtype=np.uint32))


def test_text_measures(spark):
    df = spark.createDataFrame([("ab£😀",), ("plain",)], "text string")
    r = df.select(tx.code_point_length("text").alias("c"), tx.utf8_length("text").alias("b"),
                  tx.has_non_ascii("text").alias("na")).collect()
    assert (r[0].c, r[0].b, r[0].na) == (4, 8, True)
    assert (r[1].c, r[1].b, r[1].na) == (5, 5, False)
    assert df.select(F.size(tx.tokens("text"))).collect()[0][0] == 1
