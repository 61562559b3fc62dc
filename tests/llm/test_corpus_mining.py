"""Repeated passages, filter interactions and phrases against brute-force versions.

All texts are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from neardup.llm import filter_audit, passages, phrases, tries

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Texts of few words, with shared passages, copies, odd white space, and missing or empty ones."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(40)] + ["Été", "naïve", "a,b", "THE", "of", "#1", "$5"]
    passage = [[rnd.choice(words) for _ in range(n)] for n in (35, 36, 60, 90)]
    out = [None, "", "  \n\t ", "one", " ".join(["same"] * 200), " ".join(["ab", "cd"] * 90)]
    for _ in range(60):
        own = [rnd.choice(words) for _ in range(rnd.choice([3, 20, 34, 35, 80, 300]))]
        for p in rnd.sample(passage, rnd.randint(0, 2)):
            own[(at := rnd.randrange(len(own))): at] = p[rnd.choice([0, 0, 5]): rnd.choice([len(p), len(p) - 1])]
        out.append("".join(w + rnd.choice([" ", " ", " ", "\n", "\t ", "  ", ". "]) for w in own))
    return out + out[6:20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "", "a", "b"][i % 4], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def test_repeated_passages_go(docs, texts):
    split = [re.findall(WORD, t or "") for t in texts]
    seen = Counter(tuple(w[i: i + 35]) for w in split for i in range(len(w) - 34))
    expected = {}
    for doc, words in enumerate(split):
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i: i + 35])] > 1:
                gone[i: i + 35] = [True] * 35
        expected[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r.id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeats(docs).collect()}
    assert found == expected
    assert 0 < sum(e[1] for e in expected.values()) < sum(e[0] for e in expected.values())


def test_rows_that_repeat_a_document_repeat_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, "short text"), (2, "short text"), (None, None)]
    found = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_words, r.n_removed, r.kept) for r in found) == [
        (0, 0, 0, ""), (1, 40, 40, ""), (1, 40, 40, ""), (2, 2, 0, "short text"), (2, 2, 0, "short text")]


def test_every_window_holds_a_chosen_edge():
    rnd = np.random.default_rng(3)
    for window in (9, 20, 35):
        for kinds in (1, 3, 1000):
            words = " ".join(map(str, rnd.integers(0, kinds, 400)))
            found = passages.Words(passages.spans.texts_of(pa.array([words])), window)
            starts = np.arange(400 - window + 1)
            assert (np.searchsorted(found.edges, starts + window - found.k, "right") > np.searchsorted(found.edges, starts)).all()


def test_repeat_digests(spark, small_dir):
    found = passages.document_repeats(spark, small_dir)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(WORD, texts[r.doc_id] or "")
        assert r.n_words == len(words)
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()


def expected_phrases(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i: i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("trie_bytes", [4 << 20, 60])
def test_phrases(docs, texts, trie_bytes):
    """Also with frequent phrases that are dealt to many tries."""
    found = phrases.collocations(docs, min_count=6, max_words=4 if trie_bytes < 100 else 5, top=50, trie_bytes=trie_bytes)
    rows = [([None, "en", "de"][i % 3], t) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 6, 4 if trie_bytes < 100 else 5, 50)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_trie_accepts_its_strings_alone():
    rnd = random.Random(1)
    strings = list({bytes(rnd.choices(range(256), k=rnd.randint(1, 4))) for _ in range(5000)})
    trie = tries.build(pa.array(strings, pa.binary()), np.arange(len(strings)))
    assert [trie.accept[trie.walk(s)] for s in strings] == list(range(len(strings)))
    known = set(strings)
    assert all(trie.accept[trie.walk(s)] == -1 for s in (s + b"\x00" for s in strings) if s not in known)


def expected_interactions(rows, labels):
    least = {}
    for doc, text, _ in rows:
        least[text or ""] = min(doc, least.get(text or "", doc))
    parts = defaultdict(list)
    for doc, text, part in rows:
        text = text or ""
        words = re.findall(WORD, text)
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": least[text] != doc}
        parts[part or ""].append(({f for f, x in failed.items() if x}, *labels.get(doc, (None, None))))
    out = []
    for part, found in parts.items():
        shapley, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = found
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                shapley[f] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone), sum(f in x[0] for x in found) - len(gone),
                              sum(x[0] == {f} for x in found), sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)))
        out += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_originals_are_taken_back_when_smaller_ids_arrive(spark, texts, tmp_path):
    """Files arrive one by one with falling ids; a second call takes the rest."""
    rows = [(i, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 3)}
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    folder, schema = str(tmp_path / "docs"), "doc_id long, text string, part string"
    # Made-up order: copies first, so that each original comes after its copies.
    cuts = [rows[-14:], rows[30:-14], rows[:30]]
    for i, some in enumerate(cuts):
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(folder)
        if i == 0:
            continue
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        counts = filter_audit.count_failures(stream, known, str(tmp_path / "state"), str(tmp_path / "counts"), buckets=7)
        seen = [r for part in cuts[: i + 1] for r in part]
        assert sorted(map(tuple, filter_audit.interactions(counts).collect())) == expected_interactions(seen, labels)


def test_audit_of_one_file(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    found = filter_audit.document_filter_audit(spark, small_dir)
    assert sorted(map(tuple, found.collect())) == expected_interactions([tuple(r) for r in docs], labels)
