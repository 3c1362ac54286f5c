"""Quality rules, language model, tokens, packing, classifiers and page text against plain Python versions."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm import quality_classifier, toxicity
from dockflow.llm.byte_bpe import SPLIT, BytePairs, byte_bpe, read_ranks, tokenizer_file
from dockflow.llm.html_text import Line, common_lines, extract_text, lines_of, main_text
from dockflow.llm.language_model import BackoffAutomaton, Block, language_model_scores
from dockflow.llm.packing import Limits, pack, pack_documents
from dockflow.llm.quality_rules import judge_quality

ODD = [None, "", " \n\t", "a", "a b", "  b", "x" * 3000, "1 2 3 " * 9, "é́ 👩‍👩‍👧 日本語  end ", "a\n\na\n \na"]


def texts(seed: int, n: int = 80) -> list[str | None]:
    """Made-up texts over few words, so that passages and lines repeat, and odd ones."""
    r = random.Random(seed)
    lines = [" ".join(r.choices(["the", "of", "Cat#", "dog.", "runs", "red", "on"], k=r.randint(0, 14))) for _ in range(25)]
    return [*ODD, *("\n".join(r.choices(lines, k=r.randint(1, 9))) for _ in range(n))]


def frame(spark, values: list[str | None]):
    return spark.createDataFrame([(i, t, "w") for i, t in enumerate(values)], "doc_id long, text string, words string")


def test_text_statistics_match_a_plain_count(spark):
    values = texts(1)
    for row in judge_quality(frame(spark, values)).collect():
        text = values[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert not row.kept or (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_language_model_sums_counts_over_all_blocks(spark):
    values, weight = texts(2), 50.0
    tokens = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for t in values]
    learnt = [t for i, t in enumerate(tokens) if i % 4]
    words, pairs = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([None, *t], t, strict=False))
    n = sum(words.values())

    def alone(w):
        return (words[w] + 0.5) / (n + 0.5 * (len(words) + 1))

    found = language_model_scores(frame(spark, values), F.col("doc_id") % 4 == 0, pair_weight=weight, block_bytes=500)
    rows = found.collect()
    assert len(rows) == len(values)
    for row in rows:
        t = tokens[row.doc_id]
        score = sum(log10((pairs[a, b] + weight * alone(b)) / (words[a] + weight)) for a, b in zip([None, *t], t, strict=False))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(words[w] > 0 for w in t), n)
        assert abs(row.base_score - sum(log10(alone(w)) for w in t)) < 1e-6
        assert abs(row.score - score) < 1e-6


def test_automaton_reads_long_texts_and_unlearnt_words():
    r = random.Random(4)
    values = [" ".join(r.choices("abcdefgh", k=k)) for k in (1, 511, 512, 1700)] + ["", "a new word b new word"]
    block = Block(values, np.array([False, False, True, False, False, True]))
    tokens = [[*v.split(), None] for v in values]
    learnt = [tokens[i] for i in (0, 1, 3, 4)]
    words, pairs = Counter(w for t in learnt for w in t), Counter(p for t in learnt for p in zip([None, *t], t, strict=False))
    n, weight = sum(words.values()), 20.0

    def log(a, b):
        alone = (words[b] + 0.5) / (n + 0.5 * (len(words) + 1))
        return log10((pairs[a, b] + weight * alone) / (words[a] + weight))

    found = BackoffAutomaton(block, block.counts.astype(float), n, len(words), weight).read(block)
    assert np.allclose(found, [sum(log(a, b) for a, b in zip([None, *t], t, strict=False)) for t in tokens])


def test_byte_bpe_equals_the_tokenizer_library_and_round_trips(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    encode, decode = byte_bpe(spark, path)
    values = [*texts(3), "<|endoftext|>", " " * 200 + "x", "9" * 130, "äöü" * 60]
    rows = frame(spark, values).select("doc_id", encode(F.col("text")).alias("ids")).withColumn("back", decode(F.col("ids")))
    for row in rows.collect():
        text = values[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_last_tokens_grow_with_appends_and_survive_edits():
    pairs = BytePairs(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    ends = pairs.ends(b" unbelievable")
    assert pairs.ends(b" unbelievableness", ends.copy()) == pairs.ends(b" unbelievableness")
    assert pairs.ends(b" unbelieving", ends[:9]) == pairs.ends(b" unbelieving")


def test_packed_pieces_hold_every_token_once_within_limits(spark):
    from zlib import crc32

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    values, limits = [*texts(4), "<|endoftext|> end"], Limits(64, 3, 60)
    rows = pack_documents(frame(spark, values), tokenizer_file("byte_bpe_50k.tiktoken"), Limits(50, 3, 60)).collect()
    for doc_id, text in enumerate(values):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(range(0, len(ids), 50))
        assert [r.ids_crc32 for r in pieces] == [crc32(ids[r.start : r.start + r.length]) for r in pieces]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    demands = spark.createDataFrame([(n % 40 + 1, 1, n % 30) for n in range(300)], "length long, segments long, loss_tokens long")
    sequences = {}
    for r in pack(demands, limits, pool_pieces=70).collect():
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        assert sum(r.length for r in held) <= 64 and len(held) <= 3 and sum(r.loss_tokens for r in held) <= 60
    assert sum(map(len, sequences.values())) == 300


def test_quality_classifier_tells_held_out_texts_apart():
    r = random.Random(5)

    def word() -> str:
        return "".join(r.choices("etaoinshr", k=r.randint(2, 8)))

    good = [" ".join(word() for _ in range(r.randint(20, 90))) + "." for _ in range(150)]
    bad = [" ".join(word() + "$$$" for _ in range(r.randint(20, 90))) for _ in range(150)]
    model = quality_classifier.fit([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]])
    right = [model.score(t) >= 0.5 for t in good[100:]] + [model.score(t) < 0.5 for t in bad[100:]]
    assert np.mean(right) > 0.95
    assert all(0 <= model.score(t) <= 1 for t in ODD)
    assert quality_classifier.fit([]).score("any") == 0.5


def test_pairs_of_features_match_the_sum_over_all_pairs():
    r = np.random.default_rng(6)
    n = quality_classifier.N_FEATURES
    model = quality_classifier.FactorisationMachine(0.3, r.normal(size=n), r.normal(size=(n, 4)))
    numbers, x = np.array([3, 9, 40, 77]), np.array([0.5, 1.0, 0.2, 2.0])
    pairs = sum(model.factors[numbers[i]] @ model.factors[numbers[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    assert np.isclose(model.logit(numbers, x), 0.3 + model.weights[numbers] @ x + pairs)


def test_toxicity_gradients_and_held_out_accuracy():
    r = random.Random(7)
    plain = ["".join(r.choices("etaoinshr", k=r.randint(2, 8))) for _ in range(300)]

    def text(rude: bool) -> str:
        """A made-up text; a rude one has a word of an invented family somewhere."""
        words = r.choices(plain, k=r.randint(30, 200))
        if rude:
            words[r.randrange(len(words))] = "grumpf" + r.choice(plain)
        return " ".join(words)

    sample = [(text(bool(i % 2)), i % 2) for i in range(500)]
    model = toxicity.fit(sample[:400], steps=90)
    scores = model.scores([t for t, _ in sample[400:]])
    assert np.mean((scores >= 0.5) == [y for _, y in sample[400:]]) > 0.9
    odd = model.scores(ODD)
    assert len(odd) == len(ODD) and ((odd >= 0) & (odd <= 1)).all()

    net = toxicity.RecurrentNetwork.new()
    rng = np.random.default_rng(8)
    gates = np.concatenate([rng.normal(size=(5, 6 * toxicity.HIDDEN)), np.zeros((1, 6 * toxicity.HIDDEN))])
    index, keep = np.array([[0, 1, 2, 3], [4, 1, -1, -1]]), []
    net.forward(gates, index, keep)
    grad, d_gates = net.backward(np.ones(2, np.float32), index, 5, keep)
    for row, column in [(0, 3), (1, 20), (3, 40), (4, 9)]:
        moved = gates.copy()
        moved[row, column] += 1e-2
        up = net.forward(moved, index).sum()
        moved[row, column] -= 2e-2
        assert abs((up - net.forward(moved, index).sum()) / 2e-2 - d_gates[row, column]) < 1e-3


def test_page_text_is_the_article_or_what_neighbours_do_not_share(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav>Menu</nav>'
        '<div class="ad">Buy <div>now</div></div><article><h1>A &amp; B</h1><p>One <b>bo</b>ld.<br>Two\n  three'
        '<p>Same</p><div id="comments"><p>First!</p></div></article><footer>&copy; x</footer>'
    )
    assert " ".join(line.text for line in lines_of(page)) == "A & B One bold. Two three Same"
    plain = [f"<body><p>Welcome</p><p>Story {i}</p><p>Imprint</p></body>" for i in range(4)]
    urls = ["http://a.example/x/1", "http://a.example/x/2", "http://b.example/x/1", None]
    data = [(i, u, h) for i, (u, h) in enumerate(zip(urls, plain, strict=True))] + [(8, "http://c.example", page), (9, None, None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(data, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[8] == "A & B One bold. Two three Same" and found[9] == ""
    assert found[2] == "Welcome Story 2 Imprint"
    assert all("Story" in found[i] for i in (0, 1))
    assert main_text([Line("a", False), Line("b", False)], [Line("a", False), Line("c", False)]) == "b"


@pytest.mark.parametrize("n_parts", [1, 8])
def test_all_copies_of_a_page_lose_what_the_nearest_other_page_shares(spark, n_parts):
    page = "<body><p>Welcome</p><p>Story {}</p><p>Imprint</p></body>"
    data = [(i, "http://a.example/x/1", page.format(1)) for i in range(5)]
    data += [(5, "http://a.example/x/2", page.format(2)), (6, "http://a.example/y", page.format(1)), (7, "http://b.example/", page.format(1))]
    pages = spark.createDataFrame(data, "page_id long, url string, html string").repartition(n_parts)
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == dict.fromkeys([0, 1, 2, 3, 4, 6], "Story 1") | {5: "Story 2", 7: "Welcome Story 1 Imprint"}


@pytest.mark.parametrize("n_parts", [1, 8])
def test_articles_lose_what_most_pages_of_the_host_repeat_and_no_other_line(spark, n_parts):
    page = "<body><article><h1>Story {}</h1><p>{}</p><p>Read more with a subscription</p></article></body>"
    data = [(i, f"http://a.example/x/{i}", page.format(i, "It rained." if i < 3 else f"Day {i}.")) for i in range(7)]
    data += [(10 + i, f"http://b.example/x/{i}", page.format(i, "It rained.")) for i in range(2)]
    pages = spark.createDataFrame(data, "page_id long, url string, html string").repartition(n_parts)
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {i: f"Story {i} " + ("It rained." if i < 3 else f"Day {i}.") for i in range(7)} | {
        10 + i: f"Story {i} It rained. Read more with a subscription" for i in range(2)
    }


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p class="notice">Ad<p>One</p><p>Two</p></article>', "One Two"),
        ('<article><ul><li class="ad">Ad<li>One</ul><p>Two</article>', "One Two"),
        ('<article><div><p class="ad">Ad</div>One</article>', "One"),
        ('<div class="has-sidebar"><p>One</p></div>', "One"),
        ('<form><nav>Menu</nav><p>One two three</p><div class="ad">Ad</div></form>', "One two three"),
        ('<article><h2 id="related-work">One</h2><h2 id="share">Two</h2><p>Three</p></article>', "One Two Three"),
        ('<article><p>One</p><div class="comments"><p>A long reply</p></div></article>', "One"),
        ('<article><p>One</p><div class="newsletter"><h1>News</h1><p>Longer than the rest of the text</p></div></article>', "One"),
        ('<div class="widget"><div class="promo">Ad</div><h1>One</h1><p>Two</p></div><div class="ad"><p>A long advert</p></div>', "One Two"),
        ("<b>One<div>Two</b> three</div><ul><li>Four<ul><li>Five</ul></li></ul>", "One Two three Four Five"),
    ],
)
def test_only_surroundings_are_left_out_of_a_page(page, text):
    assert " ".join(line.text for line in lines_of(page)) == text


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<!", "</", "<b><div></b>", "<li><ul></li>", '<div class="ad">x', "<h1>x", "</b>", "&amp;"])
def test_malformed_pages_take_time_in_proportion(piece):
    began = time.perf_counter()
    lines_of(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 20


def test_common_lines_have_the_longest_length():
    r = random.Random(9)
    for _ in range(200):
        a, b = r.choices("abcd", k=r.randint(0, 9)), r.choices("abcd", k=r.randint(0, 9))
        length = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1][j + 1] = length[i][j] + 1 if x == y else max(length[i][j + 1], length[i + 1][j])
        found = sorted(common_lines(a, b))
        rest = iter(b)
        assert len(found) == length[-1][-1] and all(a[i] in rest for i in found)
