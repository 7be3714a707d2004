"""The corpus operators on small hand-made rows, against plain versions of the same rules.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from curbside.llm import (decontaminate, linededup, lm, neardup, packing, passages, personal, quality, tokens,
                          webtext)
from curbside.llm.textstats import text_counts
from curbside.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, row string, word string, doc string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ta", "ri", "mo", "ne", "lu", "ké"]) for _ in range(rnd.randint(1, 3)))
                    for _ in range(n))


def frame(spark, texts, ids=None):
    """documents with further columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", f"s{k % 2}", len(t or ""), "k", "r", "w", "d")
                                  for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    lines = "\n".join(prose(50 + i, 9) for i in range(30))
    return [None, "", " \n\t", "One", "one two", base, base, base + " end", prose(2, 80) + " " + base, lines,
            prose(3, 30) + "\n" + lines, "x " * 300, prose(4, 40_000), prose(5, 60) + "\n" + prose(5, 60)]


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_follow_ascii_white_space():
    values = ["a\x0bb\x1cc d  e", None, "", "é\nü"]
    found = Texts(pa.array(values))
    assert found.counts.tolist() == [len(WORD.findall(v or "")) for v in values]
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.start, found.end, strict=True)] == [
        w for v in values for w in WORD.findall(v or "")]


def test_language_model(spark, texts):
    got = rows_by_id(lm.score_texts(frame(spark, texts)))
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    counts = Counter(w for i, t in enumerate(texts) if not held[i] for w in [*lowered(t), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = [*lowered(text), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held[i], len(words), total)
        assert got[i].n_known == sum(counts[w] > 0 for w in words)
        assert got[i].base_score == pytest.approx(base)


def test_language_model_predicts_held_out_texts_better(spark):
    rnd = random.Random(7)
    follow = {w: rnd.sample("abcdefghij", 3) for w in "abcdefghij"}
    docs = []
    for _ in range(400):
        words = ["a"]
        for _ in range(30):
            words.append(rnd.choice(follow[words[-1]]))
        docs.append(" ".join(words))
    got = [r for r in lm.score_texts(frame(spark, docs)).collect() if r.held_out]
    assert sum(r.score for r in got) > 0.7 * sum(r.base_score for r in got)


def plain_scores(docs):
    """Deleted interpolation, token by token."""
    def pairs(text):
        words = [*lowered(text), None]
        return list(zip([None, *words], words, strict=False))

    crc = [zlib.crc32(str(i).encode()) for i in range(len(docs))]
    training = [i for i, c in enumerate(crc) if c % 10]
    deleted = [i for i in training if crc[i] // 10 % lm.DELETED == 0]

    def estimates(chosen, kinds=None):
        both = Counter(p for i in chosen for p in pairs(docs[i]))
        single = Counter()
        for (_, word), n in both.items():
            single[word] += n
        kinds = kinds or len(single)
        chance = {w: (single[w] + 0.1) / (single.total() + 0.1 * (kinds + 1)) for text in docs for _, w in pairs(text)}
        return both, single, chance, kinds

    both, single, chance, kinds = estimates(training)
    rest_both, rest, rest_chance, _ = estimates([i for i in training if i not in deleted], kinds)
    events = [(rest_both[p] / rest[p[0]] / rest_chance[p[1]], 1, rest[p[0]].bit_length() - 1)
              for i in deleted for p in pairs(docs[i]) if rest[p[0]]]
    weights = lm.learn_weights(*map(np.array, zip(*events, strict=True)))
    scores = []
    for text in docs:
        score = 0
        for p in pairs(text):
            w = weights[single[p[0]].bit_length() - 1] if single[p[0]] else 0
            score += np.log10(w * both[p] / max(single[p[0]], 1) + (1 - w) * chance[p[1]])
        scores.append(score)
    return scores


@pytest.mark.parametrize("slice_bytes, part_bytes", [(300, 2000), (lm.SLICE, lm.PART)])
def test_language_model_matches_plain_scores(spark, slice_bytes, part_bytes):
    docs = [prose(i % 40, 30) + f" w{i % 90} " + prose(i, 10) for i in range(300)] + ["", prose(5, 400)]
    got = rows_by_id(lm.score_texts(frame(spark, docs), slice_bytes=slice_bytes, part_bytes=part_bytes))
    assert [got[i].score for i in range(len(docs))] == pytest.approx(plain_scores(docs), rel=1e-4)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    rnd = random.Random(size)
    values = [None, "", "one", "One", "a b"]
    for group in range(12):
        words = prose(group, rnd.randint(20, 60)).split()
        for _ in range(rnd.randint(1, 12)):
            copy = list(words)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = f"new{rnd.random()}"
            values.append(" ".join(copy))
    sets = []
    for value in values:
        words = lowered(value)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = rows_by_id(neardup.near_duplicates(frame(spark, values), size=size))
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(values))] == [
        (len(sets[i]), group[i], group[i] == i) for i in range(len(values))]


def test_links_across_components_are_all_candidates(spark):
    rnd = random.Random(3)
    sets = []
    for i in range(60):  # copies of one set of numbers with a few others, and some cut short
        own = set(range(rnd.randint(70, 100)))
        for _ in range(rnd.randint(0, 14)):
            own.discard(rnd.randrange(100))
            own.add(rnd.randrange(1000, 1040))
        sets.append(own)
    places = [(i, i % 5, i % 5 != 0) for i in range(len(sets))]
    got = neardup._across(spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "doc long, shingles array<long>"),
                          spark.createDataFrame(places, "doc long, label long, stray boolean"), 0.8)
    found = {(r.a, r.b) for r in got.collect()}
    similar = {(i, j) for j in range(len(sets)) for i in range(j)
               if i % 5 != j % 5 and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert similar and similar <= found


def test_copies_just_too_different_do_not_meet_in_pairs(spark, monkeypatch):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    values = []
    for _ in range(300):  # made-up copies of one text, about half of them changed too much to be linked
        copy = list(words)
        for at in rnd.sample(range(150), rnd.randint(0, 30)):
            copy[at] = f"new{rnd.random()}"
        values.append(" ".join(copy))
    sets = [set(zip(v.split(), v.split()[1:])) for v in values]
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    met = []
    promising = neardup._promising
    monkeypatch.setattr(neardup, "_promising", lambda pairs, *rest: met.append(pairs.count()) or promising(pairs, *rest))
    got = rows_by_id(neardup.near_duplicates(frame(spark, values), size=2))
    assert [got[i].component_id for i in range(len(values))] == group
    assert 50 < len(set(group)) < 250
    assert met[-1] < len(values)


def test_personal_data(spark):
    values = [None, "", "write é a.b@c.example.org or x@y now", "at 10.0.0.255 not 10.0.0.256", "4111 1111 1111 1111 and 4111 1111 1111 1112",
              "+1 (222) 333-4444, +12", "1" * 5000 + ".1.1.1"]
    values += [f"our password={hashlib.sha1(str(i).encode()).hexdigest()} here" for i in range(30)]
    got = rows_by_id(personal.find_personal(frame(spark, values)))
    assert [got[i].spans for i in range(6)] == ["", "", "email:8:25", "ip:3:13", "card:0:19", "phone:0:17"]
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (got[2], got[3], got[4], got[5], got[6])] == [
        (1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0)]
    assert got[2].base_sha256 == hashlib.sha256(b"email:8:25").hexdigest()
    assert sum("secret:" in got[i].spans for i in range(7, 37)) >= 27


def test_repeated_lines_keep_one_copy(spark, texts):
    got = {r.row.doc_id: r for r in linededup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert got[0].text is None and got[1].text == ""
    assert got[5].n_removed == got[12].n_removed == 0
    assert got[9].n_removed + got[10].n_removed >= 20  # one of the two texts lost most shared lines
    left = {line for r in got.values() for line in (r.text or "").split("\n")}
    assert {line for t in texts for line in (t or "").split("\n")} <= left


def test_repeated_passages_match_plain_search(spark, texts):
    size = 35
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    got = rows_by_id(passages.remove_repeated_passages(frame(spark, texts)))
    for i, own in enumerate(words):
        gone = {k for j in range(len(own) - size + 1) if seen[tuple(own[j:j + size])] > 1 for k in range(j, j + size)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_short_passages_go_wherever_they_stand(spark):
    shared = [[prose(1000 + 10 * i + k, 9) for k in range(2 + i % 4)] for i in range(30)]
    own = [[prose(5000 + 10 * i + k, 9) for k in range(6)] for i in range(60)]
    docs = ["\n".join(own[i][:3] + shared[i % 30] + own[i][3:]) for i in range(60)]
    got = {r.row.doc_id: r for r in linededup.remove_repeated_lines(frame(spark, docs)).collect()}
    for i in range(30):
        one, two = sorted((got[i], got[i + 30]), key=lambda r: r.n_removed)
        assert (one.n_removed, two.n_removed) == (0, len(shared[i]))
        assert two.text == "\n".join(own[two.row.doc_id])


def test_passages_before_empty_lines_are_the_same_at_the_end_of_a_text(spark):
    docs = [f"{a}\n{b}\n{end}" for i in range(20) for a, b in [(prose(2 * i, 9), prose(2 * i + 1, 9))]
            for end in ("", "\n" + prose(100 + i, 9))]
    got = {r.row.doc_id: r.n_removed for r in linededup.remove_repeated_lines(frame(spark, docs)).collect()}
    assert all(sorted((got[i], got[i + 1])) == [0, 2] for i in range(0, 40, 2))


def test_questions_with_other_values(spark):
    bench = spark.createDataFrame([
        (1, "If Tom has 5 apples and Tom gives Anna 3 apples, how many apples does Tom keep?"), (2, None), (3, "too short")],
        "item_id int, text string")
    docs = frame(spark, [
        "So here. If Bob has 17 apples and Bob gives Eve 12 apples, how many apples does Bob keep? Yes.",
        "If Bob has 17 apples and Carl gives Eve 12 apples, how many apples does Dan keep?", None, "", "too short", prose(1, 50)])
    assert [(r.key, r.item) for r in decontaminate.find_questions(docs, bench).collect()] == [(0, 1)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [1, 2, 3, 4, 5]


def test_text_counts():
    value = "a b c d e f g h\n\na b c d e f g h\nx # <é>"
    counts = {k: v.tolist() for k, v in text_counts(pa.array([value, None])).items()}
    assert counts == {"n_words": [19, 0], "word_chars": [21, 0], "n_symbols": [3, 0], "n_dup_lines": [1, 0],
                      "n_repeat_words": [16, 0], "n_lines": [3, 0], "n_upper": [0, 0]}


def test_quality_rejects_outliers_and_keeps_prose(spark):
    good = [prose(i, 40 + i) for i in range(120)]
    bad = [" ".join(w + "###" for w in prose(i, 50).split()) for i in range(10)] + ["x " * 60, "short", None, ""]
    got = rows_by_id(quality.quality_verdicts(frame(spark, good + bad)))
    assert all(got[i].kept for i in range(120)) and not any(got[i].kept for i in range(120, 134))
    kept = quality.keep_good(frame(spark, good + bad))
    assert kept.columns == frame(spark, [""]).columns and kept.count() == 120


def test_packing_is_complete_and_tight(spark, texts, tokenizer):
    library = tokens.load_tokenizer(tokenizer)
    got = packing.pack(frame(spark, texts), tokenizer).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = got[got.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids) and pieces.piece.tolist() == list(range(-(-len(ids) // 2048)))
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    ordered = got.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 2048
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 2048) + 1


def test_layouts_use_every_piece_once():
    rnd = np.random.default_rng(0)
    histogram = np.bincount(rnd.integers(1, 65, 5000), minlength=65)
    found = packing.layouts(histogram)
    used = Counter()
    for lengths, times in found:
        assert sum(lengths) <= 64
        for a in lengths:
            used[a] += times
    assert [used[a] for a in range(1, 65)] == histogram[1:].tolist()
    assert sum(t for _, t in found) <= 1.02 * (histogram * np.arange(65)).sum() / 64 + 1


def test_article_text(spark):
    page = ('<html><body><header>Logo</header><div class="cookie-notice">Cookies</div><div class="content"><h1>Ti&eacute;tle</h1>'
            "<p>One <b>two</b>three<p>Fo&#39;ur<script>var a='</p>'</script><ul><li>a<li>b</ul><form>Name</form></div>"
            '<div id="comments"><p>nice</p></div><footer>End</footer></body></html>')
    rows = [(i, "http://a.example/x", page) for i in range(3)] + [
        (3, None, None), (4, "", ""), (5, "http://a.example/y", "<p>cut <a href='"), (6, "http://b.example/", "plain &lt; text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = rows_by_id(webtext.extract_articles(pages), "page_id")
    assert [got[i].text for i in range(7)] == ["Tiétle One twothree Fo'ur a b"] * 3 + ["", "", "cut", "plain < text"]


def test_token_counts(spark, texts, tokenizer):
    special = ["a<|endoftext|>b", "x" * 3000, "ΑΣ ΣΑΣ don't 12,5"]
    library = tokens.load_tokenizer(tokenizer)
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts + special]
    for by_word in (True, False):
        got = rows_by_id(tokens.count_tokens(frame(spark, texts + special), tokenizer, by_word=by_word, chunk=5000))
        assert [got[i].n_tokens for i in range(len(want))] == want
        assert [got[i].n_bytes for i in range(len(want))] == [len((t or "").encode()) for t in texts + special]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_equal_the_whole(name):
    encode = tokens.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in (prose(9, 3000), "longword" * 600 + " " + prose(8, 200), "é\n\n  <|endoftext|> x " * 300):
        assert tokens.encode_long(text, encode, chunk=700, overlap=20).tolist() == encode(text)[0].tolist()


def test_empty_tables_and_odd_keys(spark, tokenizer):
    bench = spark.createDataFrame([], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    jobs = [lm.score_texts, neardup.near_duplicates, neardup.keep_one, personal.find_personal, linededup.keep_new_lines,
            passages.remove_repeated_passages, quality.quality_verdicts, quality.keep_good,
            lambda d: decontaminate.drop_contaminated(d, bench), lambda d: packing.pack(d, tokenizer),
            lambda d: tokens.count_tokens(d, tokenizer, by_word=True)]
    empty = frame(spark, ["x"]).where("false")
    odd = frame(spark, ["same text here", "same text here", "other", None], [None, None, 3, 3])
    for job in jobs:
        assert job(empty).count() == 0
        job(odd).collect()
    assert webtext.extract_articles(pages).count() == 0


def test_pipeline_stages(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).where("offset = 0").count() > 0


def test_bitmaps_of_whole_sets_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(3)
    for size, changed in ((1, 1), (50, 5), (400, 90), (5000, 1000)):
        first = rng.integers(1, 2**63, size, dtype=np.uint64)
        other = np.concatenate([first[changed:], rng.integers(1, 2**63, changed // 2, dtype=np.uint64)])
        sets = [s for s in (first, other, first[::-1]) if len(s)]
        maps = neardup.parity(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]]))
        for a, x in zip(sets, maps):
            for b, y in zip(sets, maps):
                assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
