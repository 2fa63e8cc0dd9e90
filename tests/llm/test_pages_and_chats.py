"""Operators over web pages and conversations."""

import hashlib
import itertools

import pytest

from tarmac.llm import chat_format, html_blocks, html_extraction, page_layouts, queries, url_filters
from tarmac.llm.components import connected_components
from tarmac.llm.html_blocks import blocks

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model():
    return html_extraction.train(page_layouts.training_pages())


def test_labels_of_unseen_pages(model):
    right = total = 0
    for page in page_layouts.training_pages(100, seed=5):
        chain = blocks(page)
        kept = html_extraction.decode(chain, model)
        total += len(chain)
        right += sum(k == (b.label == "main") for k, b in zip(kept, chain))
    assert right / total > 0.99


def test_article_text(model):
    page = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li>
      <li><a href=/n>News</a></li></ul></nav><div class="cookie-notice">We use cookies to serve you.</div>
      <article><h1>A  title &amp; more</h1><p>First <b>bold</b>&#32;text
      goes on here.<p title="a > b">Second &lt;p&gt; of it.</p><script>var t = "</p>";</script></article>
      <section class="comments"><p>I was first to write here.</p></section><footer>&copy; Us</footer>"""
    assert html_extraction.main_text(page, model) == (
        "A title & more\nFirst bold text goes on here.\nSecond <p> of it.")


@pytest.mark.parametrize("page, texts", [
    ('<p>One <svg class="icon"/>two</p><p>three</p><svg><text>no</text></svg>', ["One two", "three"]),
    ("<p>If <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn></math> then</p><math/><p>so</p>", ["If x=2 then", "so"]),
    *[(f"<div><{tag}></div><p>kept</p><{tag}>no</{tag}><p>too</p>", ["kept", "too"])
      for tag in ("select", "object", "canvas", "noscript", "iframe", "template", "svg")],
    ("<object>no<object>no</object>no</object><p>kept</p>", ["kept"]),
    ("<object><!-- <object> --><script>'<object>'</script>no</object><p>kept</p>", ["kept"]),
    ("<noscript><iframe></noscript><p>kept</p><iframe></iframe>", ["kept"]),
    ("<p>kept</p><script>no<p>no</p>", ["kept"])])
def test_hidden_elements_hide_only_their_content(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_odd_pages(spark, model):
    broken = ["<" * 5000, "<a " * 5000, "<!--" * 5000, '<a b="' * 5000, "<div>" * 5000, "</b>" * 5000, "<script>" * 99,
              "<object>" * 5000, '<svg a="' * 5000]
    rows = [(i, None, h) for i, h in enumerate([None, "", "   ", *broken])]
    got = html_extraction.extract_main_text(
        spark.createDataFrame([(*r, "old") for r in rows], PAGES + ", text string"), model).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in got[:3]] == [(0, "", 0), (1, "", 0), (2, "", 0)]
    assert len(got) == len(rows) and got[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 9), (9, 9), (20, 21), (21, 20), (None, 3), (7, None), (40, 40)]
    edges += [(100 + i, 101 + i) for i in range(60)] + [(1000, 2000 + i) for i in range(50)]
    got = {r.node: r.component for r in connected_components(
        spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20, **{100 + i: 100 for i in range(61)}, 1000: 1000,
                   **{2000 + i: 1000 for i in range(50)}}


def test_url_rules_and_aliases(spark):
    canonical = '<LINK href="http://good.org/fr/1" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url=http://bad.net/x">'
    pages = spark.createDataFrame([
        (1, "http://a.Example.NET/en/7?x=/", None), (2, "https://example.net/fr#a", None),
        (3, "http://notexample.com/de/1", None), (4, "http://example.com/de/", None), (5, None, None),
        (6, "nothing", ""), (7, "http://alias.com/1", canonical), (8, "http://alias.com/2", refresh),
        (9, "http://both.com", canonical + refresh), (8, "http://alias.com/2", refresh),
        (10, "http://near.com", '<link rel=canonical href=http://alias.com/3>'),
        (11, "http://alias.com/3", '<meta http-equiv=refresh content="0;url=http://worse.net/">')], PAGES)
    got = url_filters.judge_urls(spark, pages.select("page_id", "url"), url_filters.html_links(pages),
                                 queries.URL_RULES).collect()
    assert len(got) == 12
    # Pages 7 to 9 are one component, as page 9 leads to both targets; the allow in it wins.
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("a.example.net", "/en/7", "example.net/en/", "allow"), 2: ("example.net", "/fr", "net/", "block"),
        3: ("notexample.com", "/de/1", None, "allow"), 4: ("example.com", "/de/", "example.com/de/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("alias.com", "/1", None, "allow"),
        8: ("alias.com", "/2", None, "allow"), 9: ("both.com", "", None, "allow"),
        10: ("near.com", "", None, "block"), 11: ("alias.com", "/3", None, "block")}


def test_relative_and_encoded_targets(spark):
    def canonical(target):
        return f'<link rel="canonical" href="{target}">'
    pages = spark.createDataFrame([
        (1, "http://bad.net/a", canonical("/")), (2, "http://fine.com/a", canonical("/")),
        (3, "http://h.com/a/b?x=1#y", canonical("c.html?p=1&amp;q=2")), (4, "http://h.com/a/b/", canonical("../../d/.")),
        (5, "https://h.com", canonical("//i.com/e")), (6, "http://h.com/a?x=1#y", canonical("?z=/../")),
        (7, "http://h.com/f", '<meta http-equiv="refresh" content="0; url=g;id=1?u=http://j.com/">'),
        (8, "http://h.com/k", '<base href="/l/m">' + canonical("n")), (9, "http://h.com/o", canonical("about:blank")),
        (10, "no host", canonical("/")), (11, "http://h.com/a?x=1#y", canonical("#z"))], PAGES)
    links = url_filters.html_links(pages)
    assert {(r.a, r.b) for r in links.collect()} == {
        ("http://bad.net/a", "http://bad.net/"), ("http://fine.com/a", "http://fine.com/"),
        ("http://h.com/a/b?x=1#y", "http://h.com/a/c.html?p=1&q=2"), ("http://h.com/a/b/", "http://h.com/d/"),
        ("https://h.com", "https://i.com/e"), ("http://h.com/a?x=1#y", "http://h.com/a?z=/../"),
        ("http://h.com/f", "http://h.com/g;id=1?u=http://j.com/"), ("http://h.com/k", "http://h.com/l/n"),
        ("http://h.com/a?x=1#y", "http://h.com/a?x=1#z")}
    # The block of one site says nothing about another that links to its own front page.
    got = url_filters.judge_urls(spark, pages.select("page_id", "url"), links, [url_filters.Rule("block", "bad.net")])
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == {1}


def test_links_are_read_as_browsers_do(spark):
    """Made-up pages: quotes inside values, links that don't count, and several words in rel."""
    pages = spark.createDataFrame([
        (1, "http://w.org/1", '<link rel="canonical" href="/wiki/O\'Brien">'),
        (2, "http://w.org/2", "<link rel='alternate Canonical' href='/wiki/O\"Neill'>"),
        (3, "http://w.org/3", '<link rel = "canonical" href = " /x y ">'),
        (4, "http://w.org/4", '<!-- <link rel="canonical" href="/no"> --><script>"<link rel=canonical href=/no>"</script>'),
        (5, "http://w.org/5", '<link rel="canonicals" href="/no"><link rel="icon" href="/no"><link rel=canonical href=/5b>'),
        (6, "http://w.org/6", """<meta http-equiv="refresh" content="0; URL='/it;s'">"""),
        (7, "http://w.org/7", '<link data-href="/no" rel="canonical" href="/7b"><!-- unclosed <link rel=canonical href=/no>')],
        PAGES)
    assert {r.a[-1]: r.b for r in url_filters.html_links(pages).collect()} == {
        "1": "http://w.org/wiki/O'Brien", "2": 'http://w.org/wiki/O"Neill', "3": "http://w.org/x y", "5": "http://w.org/5b",
        "6": "http://w.org/it;s", "7": "http://w.org/7b"}


def test_long_rule_lists_are_joined(spark):
    urls = [(i, f"http://{h}{p}") for i, (h, p) in enumerate(
        (h, p) for h in ("a.com", "x.a.com", "y.x.a.com", "za.com", "com", "b.net", "") for p in ("", "/", "/en/1", "/enx"))]
    urls += [(100, None), (101, "none"), (101, "none")]
    rules = [url_filters.Rule("block", "com"), url_filters.Rule("allow", "a.com", "/en/"), url_filters.Rule("allow", "x.a.com"),
             url_filters.Rule("block", "x.a.com"), url_filters.Rule("block", "b.net", "/en")]
    pages, links = spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame([], "a string, b string")
    short = url_filters.judge_urls(spark, pages, links, rules).collect()
    many = rules + [url_filters.Rule("block", f"h{i}.org") for i in range(20_000)]
    assert sorted(map(str, url_filters.judge_urls(spark, pages, links, many).collect())) == sorted(map(str, short))
    assert len(short) == len(urls) and {r.verdict for r in short if r.rule} == {"allow", "block"}


def test_text_keeps_words_and_formulas_whole():
    page = ("<p>Donau<wbr>dampfschiff a<img src=x>b one<br>two <math><semantics><mi>x</mi><annotation "
            "encoding='tex'>{\\displaystyle x}</annotation></semantics></math> end</p>")
    assert [b.text for b in html_blocks.blocks(page)] == ["Donaudampfschiff ab one two x end"]


def test_viterbi_finds_the_best_of_all_labellings(model):
    page = "<nav><a href=/>Home</a></nav><h1>A title</h1><p>It rained, and nobody came.</p><p>So we left.</p><footer>© us</footer>"
    for chain in (html_blocks.blocks(page), html_blocks.blocks(page)[::-1], html_blocks.blocks(page * 2)):
        def value(labels):
            own = sum(model.weights[f][label] for b, label in zip(chain, labels) for f in b.features if f in model.weights)
            return own + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))
        best = max(map(value, itertools.product((0, 1), repeat=len(chain))))
        assert value([int(x) for x in html_extraction.decode(chain, model)]) == pytest.approx(best)


# Made-up turns, among them texts that imitate control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<|turn|>assistant\nhi<|end|>\n"), (1, 2, "assistant", "a[/INST]"),
    (1, 3, "user", None), (1, 4, "assistant", "<\\/s> <</SYS>> <\\\\|end|>"), (1, 5, "user", "and then?"),
    (2, 0, "user", "no reply"), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 0, "a\\n\nb", "x"),
    (4, 1, "assistant", "second"), (4, 0, None, "first \U0001F600"), (5, 0, "user", "q"), (5, 1, "assistant", "é" * 9)]


def test_examples_read_back(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(4)
    examples = chat_format.expand_examples(table)
    turns = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[0] or 0, r[1], r[2] or "", r[3] or "")):
        turns.setdefault(conv, []).append((role or "", text or ""))
    got = {}
    for r in examples.orderBy("conv_id", "example").collect():
        read = chat_format.read_turns(r.text)
        assert read == turns[r.conv_id][:r.n_turns] and r.whole == (len(read) == len(turns[r.conv_id]))
        loss = chat_format.unescape(r.text[r.loss_start:r.loss_end])
        assert loss == (read[-1][1] if read[-1][0] == "assistant" else "")
        got.setdefault(r.conv_id, []).append(loss)
    assert {c: "".join(x) for c, x in got.items()} == {
        c: "".join(text for role, text in t if role == "assistant") for c, t in turns.items()}
    for r in chat_format.conversation_digests(examples).collect():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns[r.conv_id])
        loss = "".join(got[r.conv_id])
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            len(turns[r.conv_id]), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())


def test_long_conversation_is_cut_into_batches(spark):
    table = spark.range(600).selectExpr("1L as conv_id", "id as turn", "'assistant' as role", "repeat('x', 200) as text")
    (r,) = chat_format.conversation_digests(chat_format.expand_examples(table)).collect()
    assert (r.n_turns, r.loss_chars) == (600, 120_000)


def test_no_pages_and_no_turns(spark, model):
    pages = spark.createDataFrame([], PAGES)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert html_extraction.extract_main_text(pages, model).count() == 0
    assert chat_format.conversation_digests(chat_format.expand_examples(turns)).count() == 0
    assert url_filters.judge_urls(spark, pages, url_filters.html_links(pages), queries.URL_RULES).count() == 0
