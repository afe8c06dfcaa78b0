"""Extraction, languages, fingerprints and chat windows on small made-up texts."""

import math
import random
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm import chat_windows, host_extraction, language_id, page_text, spot_signatures
from barlake.llm.common import word_count
from barlake.llm.jobs import PIECE_FILE, tokenizer_path

PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
<div class="ad">Buy</div><div class="story-12"><h1>A &amp; B</h1><p>One\n  <b>two</b>&nbsp;three<br>four<p>Five</div>
<div class="comments"><p>First!</p></div><footer>end</footer></body></html>"""


def test_main_texts(spark):
    rows = [(1, "http://a.example/1", PAGE, "x"), (2, "http://a.example/2", None, "x"), (3, None, "", None), (4, None, "plain", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, paths string")
    found = {r.page_id: (r.text, r.n_chars) for r in host_extraction.main_texts(pages).collect()}
    text = "A & B\nOne two three four\nFive"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("plain", 5)}
    assert host_extraction.main_texts(pages.limit(0)).count() == 0


def test_main_texts_keep_small_and_rare_containers(spark):
    def html(body):
        return f'<html><body><div class="logo">The site</div>{body}<div class="end">All rights reserved</div></body></html>'

    usual = [f'<div class="content">{f"Text {i} " * 60}<div class="note">Note {i}</div></div>' for i in range(30)]
    inner = '<div class="content"><div class="text">{}</div><table><tr><td>Cell</td></tr></table></div>'.format("Word " * 60)
    rare = f'<div class="content">Lead</div><div class="story"><p>{"Tale " * 60}</p></div><div class="more">Last words</div>'
    rows = [(i, "http://a.example/", html(body)) for i, body in enumerate([*usual, inner, rare])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n") for r in host_extraction.main_texts(pages).collect()}
    assert all(found[i] == [" ".join([f"Text {i}"] * 60), f"Note {i}"] for i in range(30))
    assert found[30] == [" ".join(["Word"] * 60), "Cell"]
    assert found[31] == ["Lead", " ".join(["Tale"] * 60), "Last words"]


def test_the_hosts_winning_paths_decide(spark, monkeypatch):
    # Made-up pages: readers' answers, teaser cards and a sign-up box that no name gives away.
    def html(i):
        card = f'<a href="/{i}"><h3>Story {i} of the day</h3></a>'
        article = f'<article><p>{f"First {i} " * 20}</p><div class="box">Get our letter</div><p>Last {i}</p></article>'
        return f'<body><div class="top">{card * 3}</div>{article}<div class="responses"><p>Reader {i} says so</p></div></body>'

    pages = spark.createDataFrame([(i, "http://a.example/", html(i)) for i in range(12)], "page_id long, url string, html string")
    texts = lambda: {r.page_id: r.text.split("\n") for r in host_extraction.main_texts(pages).collect()}
    assert texts() == {i: [" ".join([f"First {i}"] * 20), f"Last {i}"] for i in range(12)}
    page = page_text.blocks(html(1))
    assert "Reader 1 says so" not in host_extraction.text_under(page, ["/body/article"], [])
    assert "Reader 1 says so" in host_extraction.text_under(page, [], [])


def test_links_around_blocks():
    linked = lambda body: [(b.text, b.linked) for b in page_text.blocks(f"<body>{body}</body>")]
    assert linked('<a href="x"><h3>Head</h3><p>Text</p></a><p>Own</p>') == [("Head", 4), ("Text", 4), ("Own", 0)]
    assert linked('<div><a href="x"><p>In</p></div><p>Out</p>') == [("In", 2), ("Out", 0)]
    assert linked('<p><a href="x">Never closed<p>Own</p>') == [("Never closed", 12), ("Own", 0)]


def test_extraction_of_a_very_long_page(spark):
    body = "".join(f"<p>Line {i}</p>" for i in range(60_000))
    pages = spark.createDataFrame([(1, "http://a.example/", f"<body>{body}</body>")] * 2, "page_id long, url string, html string")
    assert [r.text.count("\n") for r in host_extraction.main_texts(pages).collect()] == [59_999] * 2


def test_wrappers_with_listed_names_keep_their_article():
    def lines(body):
        return [b.text for b in page_text.blocks(f"<html><body>{body}</body></html>")]

    side = '<div class="sidebar">Side</div>'
    assert lines(f'<div class="has-sidebar">{side}<article><p>One</p></article></div>') == ["One"]
    assert lines(f'<div id="search-page">{side}<div class="text">One two three</div></div>') == ["One two three"]
    assert lines(f'<div class="widget"><main>One</main></div>{side}') == ["One"]
    # Named elements beside the article stay out, also when they are longer or hold teasers.
    assert lines('<article>One</article><div class="comment-list">Long reply of a reader</div>') == ["One"]
    assert lines('<div>One two three</div><div class="related-posts"><article>Other</article></div>') == ["One two three"]
    assert lines('<div class="ad">Buy</div>') == []


def test_languages(spark):
    samples = {"en": "the cat and the dog sat on that mat", "fr": "le chat et les chiens dans une maison"}
    rows = [(i, text, lang) for lang, text in samples.items() for i in range(5)]
    labelled = spark.createDataFrame([*rows, (9, None, "en"), (9, "x", None)], "doc_id long, text string, lang string")
    model = language_id.learn(labelled, tokenizer_path(PIECE_FILE))
    texts = ["The dog and that cat", "les maisons et le chat", "12 !", None, "", "z" * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_id.identify(documents, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found][:5] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found) and found[5].lang_pred in samples
    unlearned = language_id.learn(labelled.limit(0), tokenizer_path(PIECE_FILE))
    assert {r.lang_pred for r in language_id.identify(documents, unlearned).collect()} == {"und"}


def test_word_probability_sums_over_all_pieces():
    pieces = language_id.Pieces.read(tokenizer_path(PIECE_FILE))
    table = np.random.default_rng(3).random((len(pieces) + 1, 1))
    table[-1] = 0
    rows = {int(h): i for i, h in enumerate(pieces.hashes)}

    def total(word):
        ends = range(1, len(word) + 1)
        starts = [(table[rows.get(int(language_id._hash(word[:e])), -1), 0], word[e:], e) for e in ends]
        return sum((max(p, language_id.UNCOVERED) if e == 1 else p) * total(rest) for p, rest, e in starts if p or e == 1) if word else 1

    words = ["▁international", "▁government", "▁a", "▁zqx"]
    scores = language_id.Lattice(words, pieces).log_scores(table)
    assert np.allclose(scores[:, 0], [np.log(total(w)) for w in words])
    assert int(language_id._hash("▁government")) in rows


def test_long_words_are_scored_whole(monkeypatch):
    pieces = language_id.Pieces.read(tokenizer_path(PIECE_FILE))
    table = np.random.default_rng(4).random((len(pieces) + 1, 2)) / 50
    table[-1] = 0
    rows = {int(h): i for i, h in enumerate(pieces.hashes)}
    word = "▁" + "internationalgovernmentzqx株式会社ofthe" * 3

    def log_total(language):
        sums = [Fraction(1)]  # of all segmentations of each prefix
        for end in range(1, len(word) + 1):
            p = [float(table[rows.get(int(language_id._hash(word[start:end])), -1), language]) for start in range(end)]
            p[-1] = max(p[-1], language_id.UNCOVERED)
            sums.append(sum((s * Fraction(x) for s, x in zip(sums, p) if x), Fraction(0)))
        return math.log(sums[-1].numerator) - math.log(sums[-1].denominator)

    expected = [log_total(0), log_total(1)]
    assert len(word) > 100 and np.allclose(language_id.long_word_score(word, pieces, table), expected)
    monkeypatch.setattr(language_id, "STRETCH", 7)
    assert np.allclose(language_id.long_word_score(word, pieces, table), expected)
    model = language_id.Model(["a", "b"], pieces, table)
    (name,), (score,) = language_id.Identifier(model).predict(pa.array([word[1:]]))
    assert name == "ab"[int(np.argmax(expected))] and np.isclose(score, 1 / (1 + np.exp(-abs(expected[0] - expected[1]))))


def test_remembered_words_are_bounded_by_blocks(monkeypatch):
    texts = pa.array([f"w{i} w{i + 1} shared" for i in range(50)] + [None, "123"])
    pieces = language_id.Pieces(np.unique([language_id._hash(c) for c in "▁wshared0123"]), 1)
    table = np.vstack([np.random.default_rng(1).random((len(pieces), 2)), [[0, 0]]])
    model = language_id.Model(["a", "b"], pieces, table)
    names, certain = language_id.Identifier(model).predict(texts)
    monkeypatch.setattr(language_id, "BLOCK_TEXTS", 4, raising=False)
    monkeypatch.setattr(language_id, "REMEMBERED", 10)
    identifier = language_id.Identifier(model)
    again = identifier.predict(texts)
    assert again[0] == names and again[1] == pytest.approx(certain)
    assert len(identifier.rows) <= 10 + 4 * 3


def test_fingerprints(spark):
    texts = ["the cat sat on a mat", "the cat sat on a mat", "the cat sat on a rug", "", None, "***"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = spot_signatures.document_fingerprints(documents)
    found = [r.fingerprint for r in prints.orderBy("doc_id").collect()]
    assert found[0] == found[1] != found[2] and found[3] == found[4] != found[5]
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") + 1 == F.col("b.doc_id"))
    near = [r[0] for r in pairs.orderBy("a.doc_id").select(spot_signatures.likeness(F.col("a.spots"), F.col("b.spots"))).collect()]
    assert near[0] == near[3] == 1 and 0 <= near[1] < 1


def test_fingerprints_equal_a_plain_version(spark):
    # Made-up words, some texts without any common word.
    draw = random.Random(3)
    words = ["the", "of", "und", *(f"{a}{b}é{n}" for a in "abc" for b in "xyz" for n in range(4))]
    texts = [" ".join(draw.choices(words[3 * (i % 2) :], k=draw.randrange(1, 60))) for i in range(60)]
    texts += ["the", "The of", "x", " - The; Cat_sat\n\non the\x01 mat!", "中文 " * 5, "a-" * 30_000]

    def plain(text):
        found = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        anchors = [-1] + [i for i, w in enumerate(found) if w in spot_signatures.COMMON_WORDS or zlib.crc32(w.encode()) % spot_signatures.HASHED_ANCHORS == 0]
        chains = [[w for w in found[i + 1 : i + 70] if w not in spot_signatures.COMMON_WORDS][:3] for i in anchors]
        return sorted({zlib.crc32(" ".join(c).encode()) for c in chains if c}) or [zlib.crc32(text.encode())]

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spots for r in spot_signatures.document_fingerprints(table).collect()}
    assert found == {i: plain(text) for i, text in enumerate(texts)}


def test_fingerprints_last_when_common_words_arrive(spark):
    # Made-up words; the second text has a common word where the first has none.
    start = " ".join(f"w{i}" for i in range(200))
    table = spark.createDataFrame([(1, start + " end"), (2, start + " the end")], "doc_id long, text string")
    (a,), (b,) = spot_signatures.document_fingerprints(table).select("spots").collect()
    assert len(set(a) & set(b)) > 0.8 * len(set(a) | set(b))


def test_similar_fingerprints(spark):
    draw = random.Random(5)
    base = [draw.sample(range(60), draw.choice([1, 2, 4, 8, 10, 16, 20])) for _ in range(40)]
    sets = {frozenset(b[i:] + [100 + i] * (i > 1)) for b in base for i in range(4)} - {frozenset()}
    rows = [(sorted(s), ",".join(map(str, sorted(s)))) for s in sets]
    prints = spark.createDataFrame(rows + rows[:5], "spots array<long>, fingerprint string")
    for at_least in (0.5, 0.8):
        pairs = [(a, b, len({*s} & {*t}) / len({*s} | {*t})) for s, a in rows for t, b in rows if a < b]
        found = [tuple(r) for r in spot_signatures.similar_fingerprints(prints, at_least).collect()]
        assert sorted(found) == sorted(p for p in pairs if p[2] >= at_least) != []


def test_chat_windows_round_trip(spark):
    # Made-up chats that hold the template's own marks.
    odd = r"a </turn> <\turn> <turn>x" + "\n </turn>\n"
    turns = [(1, 0, "system", "be kind"), *[(1, i, ("user", "assistant")[i % 2], f"{odd} {i} " * 9) for i in range(1, 40)]]
    turns += [(2, 0, "a%0A\nb", odd), (2, 1, "assistant", None), (2, 2, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    windows = chat_windows.format_windows(table, max_tokens=300, history_tokens=80, count_tokens=word_count)
    assert windows.filter("conv_id = 1").count() > 3 and windows.filter("n_context > 1").count() > 0
    for row in chat_windows.read_conversations(windows).collect():
        expected = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        assert [tuple(t) for t in row.turns] == expected
        assert row.loss_text == "".join(text for role, text in expected if role == "assistant")
    assert chat_windows.format_windows(table.limit(0)).count() == 0


def test_chat_windows_keep_to_their_tokens(spark):
    # Made-up chats: short turns, scripts without spaces, a long system turn and long turns.
    draw = random.Random(7)
    text = lambda: draw.choice(["ok", "word " * 50, "中文没有空格" * 20, "</turn>" * 9, "x1;" * 400])
    turns = [(c, i, "system" if i == 0 and c % 3 else ("user", "assistant")[i % 2], "be kind " * (150 if c % 3 == 2 and i == 0 else 1) if i == 0 else text())
             for c in range(9) for i in range(30)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(table, max_tokens=1200, history_tokens=300)
    encoder = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    with_history = 0
    for row in windows.collect():
        n_turns = row.text.count("<turn>")
        has_system = row.text.startswith("<turn>system")
        with_history += row.n_context > has_system
        if n_turns > 1 + has_system:
            assert len(encoder.encode(row.text, add_special_tokens=False).ids) <= len(row.text.encode()) <= 1200
    assert with_history > 9
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in chat_windows.read_conversations(windows).collect()}
    assert read == {c: [t[2:] for t in turns if t[0] == c] for c in range(9)}
