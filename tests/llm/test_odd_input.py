"""Markup, words and column names that have broken operators. All of them are made up for these tests."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from neardup.llm import bpe, page_text, quality_rules, site_quality, spans, text_classifier

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><![foo[bar]]><p>b</p>", "a\nb"),
    ("<p>Hello <script>x<y</script> world <svg><text>q</text></svg>!</p>", "Hello world !"),
    ('<div class="article-header"><h1>Head</h1></div><section id="share-prices"><p>up</p></section>', "Head\nup"),
    ('<p>x</p><p class="advert">buy</p><div class="site-footer"><p>legal</p></div>', "x"),
    ("<p>x</p><!-- open <p>y</p>", "x"),
    ("<p>k</p><![endif]--><p>m</p>", "k\nm"),
    ("<div>" * 8000 + "<p>deep</p>", "deep"),
])
def test_pages_with_odd_markup(html, text):
    page = page_text.parse(f"<html><body><article>{html}</article></body></html>")
    assert "\n".join(block for block, _ in page.blocks) == text
    assert sum(map(len, page.places.values())) < 100_000


def thue_morse(a: str, b: str) -> str:
    """1,024 letters in a pattern whose differences cancel out in sums of powers."""
    return "".join(a if i.bit_count() % 2 == 0 else b for i in range(1024))


def test_long_patterns_have_hashes_and_ids_of_their_own():
    words = [thue_morse("a", "b"), thue_morse("b", "a")]
    texts = spans.texts_of(pa.array(words))
    one, two = spans.range_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:])
    assert one != two
    again = spans.texts_of(pa.array(["xyz" + words[0]]))
    assert spans.range_hashes(again.data, np.array([3]), np.array([1027]))[0] == one
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        lines = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert bpe.Codec(bpe.codec_tables(lines)).encode(pa.array(words)).to_pylist() == [library.encode_ordinary(w) for w in words]


def test_more_labels_of_the_same_shares_give_the_same_scores():
    rnd = np.random.default_rng(2)
    labels = (rnd.random(4000) < 0.8).astype(int)
    sums = labels * 1.5 + rnd.normal(size=4000)
    even = np.concatenate([np.flatnonzero(labels == 1)[:600], np.flatnonzero(labels == 0)[:600]])
    weights = np.where(labels[even] == 1, labels.sum() / 600, (1 - labels).sum() / 600)
    means = []
    for slope, offset in (text_classifier.calibrate(sums, labels), text_classifier.calibrate(sums[even], labels[even], weights)):
        means.append((1 / (1 + np.exp(-slope * sums - offset))).mean())
    assert abs(means[0] - means[1]) < 0.02


def test_columns_with_the_names_of_working_columns_stay(spark):
    columns = ["_host", "_path", "_site", "_any", "_text", "_verdict", "verdict", "text_score", "path_site", "host_site", "host", "path"]
    rows = [(i, "plain words " * 9, "s", "en", *range(len(columns))) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "lang", *columns])
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, quality int")
    learned = site_quality.learn(docs, labels)
    for found in (site_quality.with_quality(docs, learned), quality_rules.with_verdict(docs, learned.classifier)):
        assert [tuple(r)[: len(docs.columns)] for r in found.sort("doc_id").collect()] == rows
