"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

Patterns find well-formed email addresses, IP addresses, payment card numbers
and phone numbers. The random field then labels the other tokens that hold a
digit or an @. Neighbouring tokens share a potential, and so do tokens with
the same letters and digits, or numbers with the same last digits, anywhere in
a document. Loopy message passing
carries labels along both kinds of link, so a number found once in full is
also found where it is repeated in part or in another form.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is "none of these"
SLOTS = 1 << 12
TURNS = 12  # of message passing; messages cross that many links
SURE = 0.9  # marginal probability from which a span is added
LEAST_CORE = 6  # letters and digits, or last digits of a number, that tokens must share to be linked

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A leftmost match begins where its digits begin, so other places need no try.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_DIGITS = re.compile(r"[^0-9]")
_MARKS = re.compile(r"[\W_]")

Span = tuple[int, int, int]  # kind (place in KINDS), start, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address by address from each @, which keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by place."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found.extend((3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.sub("", m[0])) <= 15)
    return found


class Graph(NamedTuple):
    """Tokens of one or more texts with their links."""

    spans: list[tuple[int, int]]
    features: list[list[int]]
    known: list[int]  # label where a pattern covers the token, else 0
    beside: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def _features(token: str) -> list[int]:
    digits = sum(c.isdigit() for c in token)
    card = 13 <= digits <= 19 and _luhn(_DIGITS.sub("", token))
    shape = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", re.sub(r"[^\W\d_]+", "a", token))
    return [crc32(x.encode()) % SLOTS for x in (f"shape {shape[:60]}", f"digits {min(digits, 20)}", f"at {'@' in token} {token.count('.')}", f"card {card}", "any")]


def add_text(graph: Graph, text: str, found: list[Span]) -> None:
    """Add a text's tokens. A token links to the next token and to the last one with the same letters and digits.

    Of a number only the last digits count, read back over the digit groups
    before it, so a number in groups links to one in a piece and to its own end.
    """
    begin, last, tail, order = -2, {}, "", sorted(found, key=lambda s: s[1:])
    covering = 0
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        core = _MARKS.sub("", m[0]).lower()
        k = len(graph.spans)
        while covering < len(order) and order[covering][2] <= start:
            covering += 1
        inside = [s[0] + 1 for s in order[covering : covering + 4] if s[1] < end and s[2] > start]
        graph.spans.append((start, end))
        graph.features.append(_features(m[0]))
        graph.known.append(inside[0] if inside else 0)
        if start == begin + 1:
            graph.beside.append((k - 1, k))
        else:
            tail = ""
        tail = (tail + core)[-LEAST_CORE:] if core.isdigit() else ""
        core = tail or core
        if len(core) >= LEAST_CORE:
            if core in last:
                graph.alike.append((last[core], k))
            last[core] = k
        begin = end


class Field(NamedTuple):
    """Potentials: of features, of neighbouring tokens, of alike tokens."""

    single: np.ndarray
    beside: np.ndarray
    alike: np.ndarray


def _agreement(labels: np.ndarray, links: list[tuple[int, int]]) -> np.ndarray:
    """How much more often two linked labels meet than chance would have it (log)."""
    met = np.full((LABELS, LABELS), 0.2)
    if links:
        a, b = np.array(links).T
        np.add.at(met, (labels[a], labels[b]), 1)
        np.add.at(met, (labels[b], labels[a]), 1)
    share = met.sum(0) / met.sum()
    return np.log(met / met.sum() / np.outer(share, share))


def fit(texts: list[str]) -> Field:
    """Train on texts labelled by the patterns, piece by piece: a softmax over
    token features, and the agreement of linked labels. Tokens that no pattern
    covers but that repeat a covered one are no evidence for "none of these",
    so they are left out."""
    graph = Graph([], [], [], [], [])
    for text in texts:
        add_text(graph, text, pattern_spans(text))
    labels, single = np.array(graph.known, int), np.zeros((SLOTS, LABELS))
    repeats = labels > 0
    for a, b in graph.alike + graph.alike[::-1]:
        repeats[a] = repeats[b] = repeats[a] or repeats[b]
    clear = (labels > 0) | ~repeats
    if len(labels):
        features, truth = np.array(graph.features)[clear], np.eye(LABELS)[labels[clear]]
        counts = np.bincount(features.ravel(), minlength=SLOTS)[:, None] + 1.0
        for _ in range(60):
            guess = np.exp(single[features].sum(1))
            gradient = np.zeros_like(single)
            np.add.at(gradient, features, np.repeat((truth - guess / guess.sum(1, keepdims=True))[:, None], features.shape[1], 1))
            single += gradient / counts - 0.001 * single
    beside, alike = ([(a, b) for a, b in links if clear[a] and clear[b]] for links in (graph.beside, graph.alike))
    return Field(single, _agreement(labels, beside), _agreement(labels, alike))


def marginals(field: Field, graph: Graph) -> np.ndarray:
    """Label probabilities of every token by loopy message passing, all links at once in each turn."""
    own = field.single[np.array(graph.features)].sum(1)
    known = np.array(graph.known)
    own[known > 0] = -50.0
    own[known > 0, known[known > 0]] = 0.0
    links = np.array(graph.beside + graph.alike, int).reshape(-1, 2)
    if len(links):
        potential = np.concatenate([np.repeat(p[None], n, 0) for p, n in ((field.beside, len(graph.beside)), (field.alike, len(graph.alike)))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        potential = np.concatenate([potential, potential])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), LABELS))
        for _ in range(TURNS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, 1)
            sent -= np.logaddexp.reduce(sent, 1)[:, None]
            messages = (messages + sent) / 2
        np.add.at(own, target, messages)
    out = np.exp(own - own.max(1, keepdims=True))
    return out / out.sum(1, keepdims=True)


def added_spans(field: Field, texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field adds to those of the patterns."""
    graph, first = Graph([], [], [], [], []), [0]
    for text, spans in zip(texts, found, strict=True):
        add_text(graph, text, spans)
        first.append(len(graph.spans))
    out: list[list[Span]] = [[] for _ in texts]
    if not graph.spans:
        return out
    chance = marginals(field, graph)
    chosen = (np.array(graph.known) == 0) & (chance[:, 1:].max(1) >= SURE)
    for k in np.flatnonzero(chosen):
        row = int(np.searchsorted(first, k, "right")) - 1
        start, end = graph.spans[k]
        while start < end and not texts[row][start].isalnum():
            start += 1
        while end > start and not texts[row][end - 1].isalnum():
            end -= 1
        if start < end:
            out[row].append((int(chance[k, 1:].argmax()), start, end))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def _find(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in chunks(batch.column("text")):
                texts = [t or "" for t in column.to_pylist()]
                found = [pattern_spans(t) for t in texts]
                more = added_spans(field, texts, found)
                counts = [[sum(s[0] == k for s in spans) for spans in found] for k in range(len(KINDS))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array([hashlib.sha256(_written(s).encode()).hexdigest() for s in found]),
                     pa.array([_written(a + b) for a, b in zip(found, more, strict=True)], pa.string()), pa.array([len(m) for m in more], pa.int64())],
                    ["row", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"],
                )

    return run


def find_personal_data(docs: DataFrame, keep: list[str | Column], sample: int = 6000, sample_chars: int = 20_000) -> DataFrame:
    """``keep`` columns of each row with the personal data in its text.

    n_email, n_ip, n_card, n_phone count the pattern's spans, and base_sha256
    is the digest of their list. spans lists all spans, those the random field
    added too (n_added), as kind:start:end in code points. The field is
    trained on a bounded sample: the first ``sample_chars`` characters of
    ``sample`` texts that hold a digit, chosen by hash. Null texts are empty.
    """
    some = docs.where(F.col("text").rlike("[0-9]")).select(F.xxhash64("text").alias("order"), F.substring("text", 1, sample_chars).alias("text"))
    field = docs.sparkSession.sparkContext.broadcast(fit([r.text for r in some.orderBy("order", "text").limit(sample).collect()]))
    packed = docs.select(F.struct(*keep).alias("row"), F.col("text"))
    kind = packed.schema["row"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    out = packed.mapInArrow(lambda it: _find(field.value)(it), f"row {kind}, {counts}, base_sha256 string, spans string, n_added long")
    return out.select("row.*", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added")
