"""Corpus operators on texts that are easily got wrong, against plain versions of the same rules.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

from curbside.llm import decontaminate, linededup, personal, webtext

PLAIN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PLAIN_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_equal_plain_patterns():
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choice("a1@@..-_ 25") for _ in range(rnd.randint(1, 40)))
        assert [s[:2] for s in personal.email_spans(text)] == [m.span() for m in PLAIN_EMAIL.finditer(text)]
        assert [s[:2] for s in personal.number_spans(text) if s[2] == "ip"] == [
            m.span() for m in PLAIN_IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]


def test_candidates_never_overlap_spans_or_each_other():
    rnd = random.Random(6)
    for _ in range(2000):
        text = "".join(rnd.choice(["555", "12", " ", ".", "-", "a1b2c3d4e5f6g7", "x [at] y [dot] org", "\n"]) for _ in range(30))
        taken = [(a, a + rnd.randint(1, 9), "ip") for a in rnd.sample(range(len(text)), 3)]
        spans = sorted((c.start, c.end) for c in personal.candidates(text, taken))
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert not any(a < end and start < b for a, b in spans for start, end, _ in taken)


def test_long_runs_take_linear_time(spark):
    values = ["7" * 1_000_000, "x" * 1_000_000 + "@", "10.0.0.1 " * 50_000]
    begin = time.monotonic()
    got = personal.find_personal(spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_ip for r in got] == [0, 0, 50_000]
    assert time.monotonic() - begin < 60


def page(body):
    return f"<html><body><nav>Menu</nav><article>{body}</article><footer>End</footer></body></html>"


def test_articles_keep_parts_with_telling_ids(spark):
    bodies = ['<h2 id="related-work">Related work</h2><p>Text', '<section id="comment-on-method"><p>Method</section>',
              '<p>Own</p><div id="comments"><p>Reader</p></div>', "<div>" * 10_000 + "deep" + "</div>" * 10_000]
    rows = [(i, "https://Me@News.example:80/a", page(b)) for i, b in enumerate(bodies)]
    got = webtext.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Related work Text", "Method", "Own", "deep"]


def test_wrappers_survive_being_stored():
    tree = webtext.template(webtext.parse(page("<ul><li>a<li>b</ul><p>c<p>d")))
    assert webtext.expression(webtext.from_json(webtext.to_json(tree))) == webtext.expression(tree)
    assert "li(#text)+" in webtext.expression(tree)


def test_questions_of_any_length_at_any_place(spark):
    questions = ["What is the capital of France?", "Add 5 3 7 9 12 31 44 and 2 up",
                 "If Tom has 3.5 apples and gives Anna 3.5 apples, how many of the 7 apples are left over?", "Why so?"]
    bench = spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    other = "If Tom has 8 apples and gives Anna 9 apples, how many of the 7 apples are left over?"
    texts = ["He asked: what is the capital of France", "What is the capital of Spain?", "now add 5 3 7 9 12 31 44 and 2 up.",
             "now add 5 3 7 9 12 31 44 and 3 more", "It was 1.5 or 2.5. " + questions[2], f"{questions[2]} {other} {other}", other, "Why so?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r.key, r.item) for r in decontaminate.find_questions(docs, bench).collect()}
    assert found == {(0, 0), (2, 1), (4, 2), (5, 2)}


def test_code_keeps_its_closing_lines(spark):
    texts = [f"def_{n}(a) {{\n  if (a > {n}) {{\n    return {n}\n  }}\n}}\n" for n in range(5)]
    shared = "A notice that stands below many texts,\nwritten over two lines of some length."
    docs = spark.createDataFrame([(i, t + (shared if i > 2 else "")) for i, t in enumerate(texts)], "doc_id int, text string")
    got = [r.text for r in linededup.keep_new_lines(docs).orderBy("doc_id").collect()]
    assert got[:3] == texts[:3]
    assert sorted(shared in t for t in got[3:]) == [False, True] and all(t in g for t, g in zip([t.rstrip() for t in texts], got, strict=True))
