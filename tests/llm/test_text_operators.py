"""Operators on texts, against tiktoken, plain Python and held-out rows."""

import collections
import os
import random
import re

import pyarrow as pa
import pytest
import tiktoken

from neardup.llm import bpe, language_id, page_text, quality_rules, site_quality, text_classifier, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = ["", None, " ", "don't're''ll 'll", "  a", " \n b\n\n  c  ", "a" * 3000, " " * 1001 + "x", "'s's't ..'s",
             "x\u0000y", "🎉🎉 ñ½²", "\t\t'd", "\x1c\x1d a", "\r\n\r\n", "abc've9 １２"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(ranks_path):
    import base64
    with open(ranks_path, "rb") as f:
        lines = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(bpe.codec_tables(lines))
    letters = random.Random(1)
    texts = ODD_TEXTS + ["".join(letters.choices("ab 's\n.9é", k=300)) for _ in range(50)]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected.encode_ordinary(t or "") for t in texts]
    assert codec.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


def _made_up_documents(spark):
    """Documents made up for the tests: good, bad and insulting ones, with null and empty texts."""
    r = random.Random(4)
    words = ["river", "stone", "green", "window", "paper", "morning", "under", "between", "yellow", "market", "letter"]
    rows, labels = [], []
    for i in range(400):
        text = r.choices(words, k=40)
        if i % 4 == 0:
            text = [w + "###" for w in text]
        if i % 5 == 0:
            for at in r.sample(range(40), 4):
                text[at] = r.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(text), "en", f"host{i % 3}", "x"))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "host1", None), (1002, "?! 12", "en", "host1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_rules_measure_and_judge(spark):
    docs, labels = _made_up_documents(spark)
    found = quality_rules.with_verdict(docs, quality_rules.train(docs, labels)).collect()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        q = r.quality_rules
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert q.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        if r.doc_id < 1000 and not q.base_failed:
            assert q.kept == (r.doc_id % 4 != 0)
        assert r.score in ("x", None)


def test_repeated_lines_count_from_the_second_on(spark):
    model = quality_rules.text_classifier.fit(spark.createDataFrame([], "id long, label int, text string"))
    df = spark.createDataFrame([("a b\n\n a\na b\n  \n  \na b",), ("a\n",), ("\n",)], "text string")
    assert [r.quality_rules.n_dup_lines for r in quality_rules.with_verdict(df, model).collect()] == [2, 0, 0]


def test_site_quality_judges_texts_and_keeps_columns(spark):
    docs, labels = _made_up_documents(spark)
    found = site_quality.with_quality(docs, site_quality.learn(docs, labels)).collect()
    assert len(found) == docs.count()
    right = [r.site_quality.kept == (r.doc_id % 4 != 0) for r in found if r.doc_id < 1000]
    assert sum(right) / len(right) > 0.98


def test_toxic_spans_and_scores(spark):
    docs, labels = _made_up_documents(spark)
    field = toxicity.train(docs, labels.where("doc_id % 7 <> 0"))
    for r in toxicity.with_toxicity(docs, field).collect():
        assert r.toxicity.predicted == int(r.doc_id < 1000 and r.doc_id % 5 == 0)
        assert 0 <= r.toxicity.score <= 1
        said = " ".join(r.text[s.start: s.end] for s in r.toxicity.toxic_spans).split()
        assert said == [w for w in re.findall(r"\w+", r.text or "") if w in ("blockhead", "nitwit")]


def test_languages_of_held_out_texts(spark):
    r = random.Random(2)
    parts = {"aa": ["tho", "ing", "wer"], "bb": ["éau", "que", "oui"], "cc": ["sch", "ung", "ich"]}
    rows = [(i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(12)), lang)
            for i in range(300) for lang in [r.choice(list(parts))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?", None), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 <> 0"))
    for row in language_id.with_language(docs.where("doc_id % 3 = 0 or doc_id >= 900"), model).collect():
        assert row.language.lang_pred == (row.lang if row.doc_id < 900 else "und")
    nothing = language_id.train(docs.where("false"))
    assert {x.language.lang_pred for x in language_id.with_language(docs, nothing).collect()} == {"und"}


def test_article_text_without_page_furniture(spark):
    page = ('<html><body><nav><ul><li>Home</li></ul></nav><div class="cookie notice">Accept</div><article><h1>T&amp;C {0}'
            '</h1><p>One  <b>two</b>\n three{1}</article><div class="ad">Buy</div><footer>(c)</footer>'
            '<script>var t="</p>";</script></body></html>')
    rows = [(i, f"http://h{i % 2}.example/x", page.format(i, "<p>more" * (i % 5))) for i in range(30)]
    rows += [(100, None, None), (101, "nonsense", ""), (102, "http://h0.example/", "plain text only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert found[100] == found[101] == "" and found[102] == "plain text only"
    for i in range(30):
        assert found[i] == "\n".join([f"T&C {i}", "One two three", *["more"] * (i % 5)])


def test_copies_of_a_page_keep_their_article(spark):
    page = "<html><body><div class=menu2>Home</div><article><h1>T{0}</h1><p>Text{1}</article></body></html>"
    rows = [(i, "http://copies.example/", page.format(0, "")) for i in range(200)]
    rows += [(200 + i, "http://mixed.example/", page.format(max(0, i - 150), "<p>more" * (max(0, i - 150) % 5))) for i in range(200)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("T0\nText" in found[i] for i in range(350))
    assert found[399] == "\n".join(["T49", "Text", *["more"] * 4])


def test_variety_of_layouts_does_not_depend_on_the_number_of_pages(spark):
    rows = [(host, "p", layout, pages // 10) for host, pages in (("small", 1000), ("large", 10**9)) for layout in range(10)]
    seen = spark.createDataFrame(rows, "host string, place string, layout long, n long")
    small, large = (r.layout for r in page_text._entropy(seen, ["host", "place"], "layout").collect())
    assert abs(small - large) < 1e-9 and small > 0.5


@pytest.mark.parametrize("wrapper", ["main", "div class='w-1/2 wrapper'", "div><div"])
def test_article_inside_wrappers_of_constant_layout(spark, wrapper):
    page = ("<html><body><{0}><div class=links><p>Home</div><article><h1>T{1}</h1><p>Text{2}</article></{3}></body></html>")
    rows = [(i, "http://h.example/", page.format(wrapper, i, "<p>more" * (i % 5), wrapper.split()[0].split(">")[0])) for i in range(60)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "\n".join([f"T{i}", "Text", *["more"] * (i % 5)]) for i in range(60))


def test_path_without_labels_has_the_evidence_of_its_host(spark):
    rows = [(h, "known", int(h == "good")) for h in ("good", "bad") for _ in range(50)]
    sites = site_quality.site_evidence(spark.createDataFrame(rows, "host string, path string, label int"))
    model = text_classifier.fit(spark.createDataFrame([(i, i % 2, "a b") for i in range(40)], "id long, label int, text string"))
    docs = spark.createDataFrame([("good", "new", "a"), ("bad", None, "a"), ("other", "new", "a")], "source string, lang string, text string")
    found = site_quality.with_quality(docs, site_quality.SiteQuality(model, sites)).collect()
    odds = {r.source: r.site_quality.site_log_odds for r in found}
    assert len(found) == 3 and odds["good"] > 0.1 and odds["bad"] < -0.1 and odds["other"] == 0
