"""The conversation tree, the similarity join and the spelling groups against plain versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm import jaccardjoin
from curbside.llm.jaccardjoin import alike, similar_sets
from curbside.llm.spelling import minimal_acceptor, one_edit_pairs, spelling_variants
from curbside.llm.turntrie import conversation_trie, id_digests

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, path string"


def plain_tree(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes) of every node."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[n] for n in found if len(n) == len(node) + 1 and n[:-1] == node]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        found[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                       sum(b[5] for b in below) or 1, own + sum(b[6] for b in below))
    return sorted(found.values())


def tree_rows(nodes):
    return sorted(tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect())


def test_conversation_tree(spark):
    rnd = random.Random(5)
    conversations = {c: [(rnd.choice(["user", "bot"]), rnd.choice(["", "hé", "yes"])) for _ in range(rnd.randint(1, 5))] for c in range(60)}
    long = [("user", f"turn {i}") for i in range(70)]
    # two copies of a long one, one that leaves it late, one that ends on the way, and one without turns
    conversations |= {100: long, 101: long, 102: [*long[:20], ("bot", "other")], 103: long[:16], 104: []}
    rows = [(c, i, r or None, t or None, "n", 1, "p") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    nodes, ends = conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(104,), (100,)], "conv_id long"))
    assert tree_rows(nodes) == plain_tree(conversations)
    last = {r.conv_id: r.depth for r in ends.join(nodes.select("node", "depth"), "node").collect()}
    assert last == {c: len(t) for c, t in conversations.items()}


def test_conversation_tree_of_odd_rows(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], TURNS))
    assert nodes.isEmpty() and ends.isEmpty()
    # a null turn comes first, repeated rows are turns of their own, null text is empty text
    rows = [(1, 0, "u", "b"), (1, None, "u", "a"), (1, 0, "u", "b"), (2, 5, "u", "a"), (3, 1, None, None), (4, 1, "", "")]
    nodes, _ = conversation_trie(spark.createDataFrame([(*r, "n", 1, "p") for r in rows], TURNS))
    assert tree_rows(nodes) == plain_tree({1: [("u", "a"), ("u", "b"), ("u", "b")], 2: [("u", "a")], 3: [("", "")], 4: [("", "")]})


def test_id_digests(spark):
    ids = [*range(-3, 70_000, 7)]
    members = spark.createDataFrame([("x", i) for i in ids] + [("y", 9), ("y", 10), ("y", 9)], "name string, id long")
    got = {r["g"]["name"]: r["sha256"] for r in id_digests(members.selectExpr("struct(name) AS g", "id"), "g", "id").collect()}
    assert got == {"x": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), "y": hashlib.sha256(b"9,10").hexdigest()}


def test_similarity_join_equals_comparing_all_pairs(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choice("aeioumnrst") for _ in range(5)) for _ in range(400)]
    bases = [[rnd.choice(words) for _ in range(rnd.choice([30, 60, 200]))] for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "one two", "ONE Two"]
    for _ in range(150):  # copies with up to six changed words each, on both sides of the limit
        text = list(rnd.choice(bases))
        for _ in range(rnd.randint(0, 6)):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        texts.append(" ".join(text))
    texts.append(" ".join(rnd.choice(words) for _ in range(50_000)))
    rows = [(i, t, "k", 1, "d") for i, t in enumerate(texts)]
    rows += [rows[-2], (None, texts[-2], "k", 1, "d")]
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[j:j + 3]) for j in range(max(1, len(found) - 2))} if found else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n int, doc string")
    got = sorted((tuple(r) for r in similar_sets(docs).collect()), key=str)
    want = [(i, len(sets[i]), root[i]) for i in sets]
    want += [want[-2], (None, *want[-2][1:])]
    assert got == sorted(want, key=str) and 20 < len(set(root.values())) < 150
    assert similar_sets(docs.limit(0)).isEmpty()


def test_no_texts_are_moved_for_long_documents_that_only_share_some_passages(spark, monkeypatch):
    rnd = random.Random(8)
    passages = [" ".join(f"w{rnd.randrange(10**9)}" for _ in range(300)) for _ in range(40)]
    texts = [" ".join(passages[:7] + passages[7 + 3 * i:10 + 3 * i]) for i in range(8)]
    texts.append(texts[0] + " end")
    looked_at = []
    verified = jaccardjoin._verified
    monkeypatch.setattr(jaccardjoin, "_verified", lambda pairs, *rest: looked_at.append(pairs.count()) or verified(pairs, *rest))
    # as in a large corpus, where counts of shingles no longer tell which are rare
    monkeypatch.setattr(jaccardjoin, "shingle_ranks", lambda *_: np.zeros(1 << jaccardjoin.COUNTER_BITS, dtype=np.uint8))
    got = similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 8 for i in range(9)}
    assert sum(looked_at) == 1


def test_parity_maps_never_overstate_a_difference():
    rnd = np.random.default_rng(4)
    pool = rnd.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [pool[:n] for n in (1, 2, 127, 128, 129, 140, 1000, 1100)] + [pool[1000:2000], pool[500:1500], pool[:0]]
    maps = jaccardjoin.parity_maps(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    a, b = (x.ravel() for x in np.meshgrid(range(len(sets)), range(len(sets))))
    found = jaccardjoin.least_differing(maps.take(pa.array(a)), maps.take(pa.array(b)))
    exact = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    assert (found <= exact).all() and (found[a == b] == 0).all()
    assert found[(a == 6) & (b == 8)] > 0.1 * 1000


def test_acceptor_is_minimal_and_composes_to_one_edit():
    arcs, _ = minimal_acceptor(["stop", "stops", "top", "tops"])
    assert len(arcs) == 6  # "top" and its endings are shared
    rnd = random.Random(1)
    words = sorted({"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 6))) for _ in range(300)})
    got = Counter(frozenset(p) for p in one_edit_pairs(words))
    assert got == Counter(frozenset(p) for p in combinations(words, 2) if one_edit(*p))
    assert one_edit_pairs([]) == one_edit_pairs(["a"]) == []
    long = "ab" * 1500
    assert one_edit_pairs([long, long + "a"]) == [(long + "a", long)]


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("part_words", [4, 10_000])
def test_spelling_variants(spark, part_words):
    rnd = random.Random(2)
    counts = Counter()
    for _ in range(25):
        word = "".join(rnd.choice("abcé") for _ in range(7))
        counts[word] += 300
        for n in (50, 6, 5, 4):  # a chain of typos, ever rarer
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "d", "ab"]) + word[at + 1:]
            counts[word] += n
    texts = [None, "", "12 ."] + [f"{w.upper() if w.isascii() and n % 2 else w}," * n for w, n in counts.items()]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want = set()
    form = {}
    for word, n in words.items():
        near = [w for w in words if w != word and one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 5 * n:
            form[word] = best
        want.add((word, form.get(word), n, len(near), words[best] if word in form else None))
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = spelling_variants(docs, part_words=part_words).collect()
    assert {(r.word, r.form, r.n, r.n_near, r.form_n) for r in got} == want and len(got) == len(want)
    for r in got:
        end = r.word
        while end in form:
            end = form[end]
        assert r.root == end
    assert any(form.get(f) for f in form.values())


def test_spelling_variants_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)


def test_pairs_are_verified_on_their_texts():
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))}

    words = [f"w{i}" for i in range(62)]  # 60 shingles
    pairs = [("a b", "A  B"), ("a b", "b a"), ("a b c a b c", "a b c a b c a b c"), (" ".join(words), " ".join(words[:56])),
             (" ".join(words), " ".join(words[:55])), (" ".join(words), " ".join([*words[:30], "new", *words[31:]]))]
    expected = [100 * len(shingles(a) & shingles(b)) >= 90 * len(shingles(a) | shingles(b)) for a, b in pairs]
    assert expected == [True, False, True, True, False, True]
    assert alike(*(pa.array(side) for side in zip(*pairs)), 3, 90, True).tolist() == expected
