"""Personal data and credentials in texts, found by rules and by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers. Further candidates (other digit groups, spelt-out addresses, random-looking words)
are judged by labelers that each vote yes, no or nothing: patterns, lists of cue words
(gazetteers) and checks of the context. Nobody labels data by hand: expectation-maximisation
over the votes of all candidates of the corpus estimates how far each labeler can be
trusted, and its probabilities train a logistic classifier on the candidates' features,
which decides. Votes and features form few combinations, so only counts of combinations
reach the driver, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.llm.words import Texts, slices

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# These two also match a run of characters that could begin an address but doesn't, without a
# group, so that the search goes on behind the run and long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words near which a number or string is likely private, by kind.
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell", "contact"},
    "secret": {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "credentials"},
}
#: Words before numbers that are not private.
PLAIN_CUES = {"version", "isbn", "no", "number", "page", "order", "id", "invoice", "doi", "sha", "commit", "issue"}
SPELT = re.compile(r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]+)+", re.IGNORECASE)
LOCAL_PHONE = re.compile(r"(?<![0-9.+-])\(?[0-9]{2,5}\)?[ .-][0-9]{2,4}[ .-][0-9]{2,5}(?:[ .-][0-9]{2,5})?(?![0-9-]|\.[0-9])")
KEY_TEXT = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk-", "xox", "AIza", "eyJ")

_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[list(b"0123456789")] = True
_NUMBER_CHARS = _DIGITS.copy()
_NUMBER_CHARS[list(b" ().+-")] = True
_MAIL_CHARS = _DIGITS.copy()
_MAIL_CHARS[list(b"._%+-@ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def number_spans(text: str) -> list[tuple[int, int, str]]:
    """IP addresses, cards and phone numbers with a plus sign in a text."""
    found = [(m.start(), m.end(), "ip") for m in IP.finditer(text)
             if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    found += [(m.start(), m.end(), "card") for m in CARD.finditer(text)
              if 12 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    return found + [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]


def email_spans(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), "email") for m in EMAIL.finditer(text) if m[1]]


@dataclass
class Candidate:
    """A span that may be private: its kind, the votes of all labelers and its features."""

    start: int
    end: int
    kind: str
    votes: tuple[int, ...]
    features: tuple[int, ...]


def _words_before(text: str, start: int) -> list[str]:
    return [w.strip(":=\"'(,.").lower() for w in re.split(r"[\s=:]+", text[max(0, start - 40):start]) if w][-3:]


def judge(kind: str, span: str, before: list[str]) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """The labelers' votes (1 private, 0 not, -1 no opinion) and the features of a candidate.

    Labelers: two patterns, two lists of cue words and two checks of form.
    """
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    cue, plain = bool(CUES[kind] & set(before)), bool(PLAIN_CUES & set(before))
    mixed = min(digits, letters) >= 3
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    if kind == "secret":
        pattern = 1 if span.startswith(KEY_PREFIXES) else -1
        form = 1 if len(span) >= 16 and mixed and changes >= 4 else 0
        other = 1 if re.fullmatch("[0-9a-f]{16,}", span) and mixed else (0 if "-" in span or "_" in span or "/" in span else -1)
    elif kind == "phone":
        pattern = 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else -1
        form = 1 if 9 <= digits <= 12 else 0
        other = 0 if re.search(r"(?:19|20)[0-9]{2}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{2}[.-][0-9]{2}[.-](?:19|20)[0-9]{2}", span) else -1
    else:
        pattern, form, other = 1, 1 if letters >= 8 else 0, -1
    votes = (pattern, form, other, 1 if cue else -1, 0 if plain else -1)
    features = (KINDS.index(kind), int(cue), int(plain), int(mixed), min(changes // 4, 3), min(len(span) // 8, 4),
                int(pattern == 1))
    return votes, features


def candidates(text: str, taken: list[tuple[int, int, str]]) -> list[Candidate]:
    """Further spans of a text that may be private, apart from those already taken."""
    found = [(m.start(), m.end(), "phone") for m in LOCAL_PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    found += [(m.start(), m.end(), "secret") for m in KEY_TEXT.finditer(text)
              if any(c.isdigit() for c in m.group()) and any(c.isalpha() for c in m.group())]
    if "dot" in text.lower():
        found += [(m.start(), m.end(), "email") for m in SPELT.finditer(text)]
    held, passed, reach = [], 0, 0
    others = sorted(taken)
    for start, end, kind in sorted(found):
        while passed < len(others) and others[passed][0] < end:
            reach = max(reach, others[passed][1])
            passed += 1
        if reach <= start:
            reach = end
            held.append(Candidate(start, end, kind, *judge(kind, text[start:end], _words_before(text, start))))
    return held


def _runs(texts: Texts, inside: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Text number, start and end of the runs of inside bytes of one text that hold a wanted byte."""
    n = len(texts.data)
    if not n or not wanted.any():
        return np.empty((0, 3), np.int64)
    breaks = np.concatenate([[True], inside[1:] != inside[:-1]])
    edges = texts.bounds[:-1]
    breaks[edges[edges < n]] = True
    starts = np.flatnonzero(breaks)
    which = np.unique(np.searchsorted(starts, np.flatnonzero(wanted), side="right") - 1)
    ends = np.append(starts, n)[which + 1]
    return np.column_stack([np.searchsorted(texts.bounds, starts[which], side="right") - 1, starts[which], ends])


def find_spans(column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, str]], list[Candidate]]]:
    """Row, spans and further candidates of every text that has any, in code points.

    The patterns run on the stretches of text that can hold a match: runs of characters a
    match may have, with a digit or an @ inside; candidates also need a digit or "dot".
    """
    texts = Texts(column)
    data = texts.data
    digit, at = _DIGITS[data], data == ord("@")
    found: dict[int, list[tuple[int, int, str]]] = {}
    raw = data.tobytes()
    for inside, wanted, spans in ((_NUMBER_CHARS[data], digit, number_spans), (_MAIL_CHARS[data], at, email_spans)):
        for row, start, end in _runs(texts, inside, wanted).tolist():
            for a, b, kind in spans(raw[start:end].decode("ascii")):  # such runs are ASCII
                found.setdefault(row, []).append((start + a, start + b, kind))
    opens = np.flatnonzero((data == ord("(")) | (data == ord("[")))
    spots = np.concatenate([np.flatnonzero(digit), opens])
    rows = np.unique(np.searchsorted(texts.bounds, spots, side="right") - 1)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    for row in rows.tolist() + sorted(set(found) - set(rows.tolist())):
        first = int(before[texts.bounds[row]])
        base = [(int(before[a]) - first, int(before[b]) - first, kind) for a, b, kind in found.get(row, [])]
        yield row, base, candidates_near(column[row].as_py(), base)


def candidates_near(text: str, base: list[tuple[int, int, str]], around: int = 60) -> list[Candidate]:
    """candidates(), looked for only near digits and brackets, so long plain text costs nothing."""
    stretches: list[list[int]] = []
    for m in re.finditer(r"[0-9(\[]\S*", text):
        a, b = max(0, m.start() - around), min(len(text), m.end() + around)
        if stretches and a <= stretches[-1][1]:
            stretches[-1][1] = b
        else:
            stretches.append([a, b])
    found = []
    ordered = sorted(base)
    ends = list(accumulate((e for _, e, _ in ordered), max))
    for a, b in stretches:
        while a and not text[a - 1].isspace():  # whole words
            a -= 1
        while b < len(text) and not text[b].isspace():
            b += 1
        near = [(s - a, e - a, k) for s, e, k in ordered[bisect_right(ends, a):bisect_left(ordered, (b,))] if e > a]
        found += [Candidate(c.start + a, c.end + a, c.kind, c.votes, c.features) for c in candidates(text[a:b], near)]
    return list({(c.start, c.end): c for c in found}.values())


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over combinations of votes and how often each occurs.

    Returns the probability that a candidate with each combination is private, and each
    labeler's chances to vote no and yes on a private and on a plain candidate. It starts
    from labelers that are right four times in five, so "private" keeps its meaning.
    """
    yes, no = votes == 1, votes == 0
    chance = np.tile([[0.2, 0.8], [0.8, 0.2]], (votes.shape[1], 1, 1))  # labeler, private or plain, vote
    share = 0.5
    for _ in range(rounds):
        log = np.log(chance)
        score = (yes @ (log[:, 0, 1] - log[:, 1, 1]) + no @ (log[:, 0, 0] - log[:, 1, 0])
                 + np.log(share) - np.log(1 - share))
        private = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        for k, weight in enumerate((private * counts, (1 - private) * counts)):
            prior = np.array([2.0, 8.0]) if k == 0 else np.array([8.0, 2.0])
            sums = np.stack([weight @ no, weight @ yes], axis=1) + prior
            chance[:, k] = sums / sums.sum(axis=1, keepdims=True)
        share = float(np.clip((private @ counts + 1) / (counts.sum() + 2), 0.01, 0.99))
    return private, chance


def _design(features: np.ndarray) -> np.ndarray:
    """One column for each value of each feature, and a constant."""
    sizes = (len(KINDS), 2, 2, 2, 4, 5, 2)
    return np.concatenate([np.ones((len(features), 1)), *[np.eye(n)[features[:, i]] for i, n in enumerate(sizes)]], axis=1)


def train_classifier(features: np.ndarray, private: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method over weighted combinations."""
    x = _design(features)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (private - p)) - ridge * weights
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(docs: DataFrame, text: str = "text") -> np.ndarray | None:
    """The classifier's weights, learnt from every candidate of docs; None without candidates."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(list(c.votes), list(c.features)) for part in slices(batch, "text")
                    for _, _, more in find_spans(part.column("text")) for c in more]
            yield pa.RecordBatch.from_pydict({"votes": [r[0] for r in rows], "features": [r[1] for r in rows]},
                                             schema=pa.schema([("votes", kind), ("features", kind)]))

    kind = pa.list_(pa.int32())
    seen = docs.select(F.col(text).alias("text")).mapInArrow(vote, "votes array<int>, features array<int>") \
        .groupBy("votes", "features").count().collect()  # combinations, a few thousand at most
    if not seen:
        return None
    votes, features, counts = (np.array([row[i] for row in seen]) for i in range(3))
    private, _ = reliabilities(votes, counts)
    return train_classifier(features, private, counts)


def find_personal(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of docs: key, counts of the patterns' spans by kind, base_sha256 and spans.

    spans lists all spans as kind:start:end, in code points with the end excluded, by start
    and then by kind; base_sha256 is the SHA-256 of the same list of the patterns' spans
    alone. Null and empty texts have none. Rows with equal or null keys stand for themselves.
    """
    weights = fit(docs, text)
    names = [f"n_{kind}" for kind in KINDS[:4]]

    def listed(spans: list[tuple[int, int, str]]) -> str:
        return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                counts = np.zeros((4, n), dtype=np.int64)
                hashes, spans = [nothing] * n, [""] * n
                for row, base, more in find_spans(part.column("text")):
                    for _, _, kind in base:
                        counts[KINDS.index(kind), row] += 1
                    if more and weights is not None:
                        x = _design(np.array([c.features for c in more])) @ weights
                        more = [c for c, s in zip(more, x, strict=True) if s > np.log(threshold / (1 - threshold))]
                    hashes[row] = hashlib.sha256(listed(base).encode()).hexdigest()
                    spans[row] = listed(base + [(c.start, c.end, c.kind) for c in more])
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, counts), pa.array(hashes),
                                                  pa.array(spans)], names=["key", *names, "base_sha256", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["key"], *[T.StructField(c, T.LongType()) for c in names],
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)
