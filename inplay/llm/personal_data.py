"""Personal data in texts: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers written in full. The field
labels them together with the other number-like mentions of a document: neighbours in reading order
share a potential, and so do distant mentions that end in the same digits. Loopy message passing
spreads a label to the mentions that a pattern misses, such as a phone number repeated without its
country code."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inplay.llm.words import small_slices
from inplay.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")
HINT = re.compile(r"[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MENTION = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9])+")
LEAST_DIGITS = 7
ROUNDS = 12
# Labels of a mention written as nowhere else: none, or one of the kinds.
UNSEEN = np.array([0.96, 0.01, 0.01, 0.01, 0.01])
# Two unrelated mentions end in the same digits once in 10^7 times.
AGREE = LEAST_DIGITS * float(np.log(10))
# Against any label but the one that a pattern gave; no number of links outweighs it.
CERTAIN = -1e6

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            last = found.end()
            yield 0, start, last


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """The leftmost non-overlapping matches of each kind that pass its test, by kind and start."""
    if not HINT.search(text):
        return []
    spans = list(_emails(text))
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _shape(text: str) -> str:
    """How a mention is written, apart from a country code: its last ten digits' groups."""
    if "@" in text:
        return "@"
    digits = 0
    for at in range(len(text) - 1, -1, -1):
        digits += "0" <= text[at] <= "9"
        if digits == 10 and len(_digits(text)) <= 12:
            text = text[at:]
            break
    return re.sub(r"[0-9]", "9", text.strip("( "))[:24]


def _mentions(text: str) -> list[tuple[Span, str, str]]:
    """All mentions in reading order as (span, shape, key); kind -1 where no pattern matched."""
    known = pattern_spans(text)
    if not HINT.search(text):
        return []
    free = [(-1, *m.span()) for m in MENTION.finditer(text) if len(_digits(m[0])) >= LEAST_DIGITS]
    taken = sorted((s, e) for _, s, e in known)
    starts = np.array([s for s, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
    kept = [(k, s, e) for k, s, e in free
            if not (n := int(np.searchsorted(starts, e))) or ends[n - 1] <= s]
    out = []
    for span in sorted(known + kept, key=lambda x: (x[1], x[2], x[0])):
        said = text[span[1] : span[2]]
        out.append((span, _shape(said), said.lower() if span[0] in (0, 1) else _digits(said)[-LEAST_DIGITS:]))
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for text in batch.column("text").to_pylist():
            last = None
            for (kind, _, _), shape, _ in _mentions(text or ""):
                seen["shape", shape, kind] += 1
                if last is not None:
                    seen["next", str(last), kind] += 1
                last = kind
        yield pa.RecordBatch.from_pylist(
            [{"what": w, "given": g, "kind": k, "n": n} for (w, g, k), n in seen.items()],
            pa.schema([("what", pa.string()), ("given", pa.string()), ("kind", pa.int32()), ("n", pa.int64())]))


def fit_potentials(docs: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Log potentials of labels given a mention's shape, and of neighbouring labels, piece by piece,
    from the pattern labels of all documents.

    A tenth of each shape's potential is that of an unseen one: a form that patterns never match can
    be common, and still a repeated number written so keeps its label."""
    rows = (docs.select("text").mapInArrow(_count, "what string, given string, kind int, n long")
            .groupBy("what", "given", "kind").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    following = np.ones((5, 5))
    for what, given, kind, n in rows:
        if what == "shape":
            shapes.setdefault(given, np.array([2.0, 0.1, 0.1, 0.1, 0.1]))[kind + 1] += n
        else:
            following[int(given) + 1, kind + 1] += n
    chain = np.log(following * following.sum() / np.outer(following.sum(1), following.sum(0)))
    return {s: np.log(0.9 * n / n.sum() + 0.1 * UNSEEN) for s, n in shapes.items()}, 0.25 * chain


def pass_messages(unary: np.ndarray, edges: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Loopy belief propagation: log beliefs of the nodes. ``pair`` has a label matrix for each edge."""
    source, target = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    sent = np.zeros((len(source), unary.shape[1]))
    for _ in range(ROUNDS):
        belief = unary.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
        sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = unary.copy()
    np.add.at(belief, target, sent)
    return belief - np.logaddexp.reduce(belief, axis=1)[:, None]


def label_texts(texts: list[str | None], shapes: dict[str, np.ndarray], chain: np.ndarray,
                agree: float = AGREE) -> list[list[Span]]:
    """All spans of each text, by kind and start. Mentions that a pattern found keep their label.

    Mentions with the same last digits are all linked to one of them, a labelled one if there is any,
    so that a label reaches each repeat directly, however many there are."""
    spans, unary, edges, kinds = [], [], [], []
    for owner, text in enumerate(texts):
        found = _mentions(text or "")
        if all(kind >= 0 for (kind, _, _), _, _ in found):  # nothing is left to label
            spans += [(owner, span) for span, _, _ in found]
            unary += [np.where(np.arange(5) == span[0] + 1, 0, CERTAIN) for span, _, _ in found]
            continue
        hubs: dict[str, int] = {}
        for i, ((kind, _, _), _, key) in enumerate(found):
            if key not in hubs or kind >= 0 > found[hubs[key]][0][0]:
                hubs[key] = i
        first = len(spans)
        for i, (span, shape, key) in enumerate(found):
            spans.append((owner, span))
            unary.append(np.where(np.arange(5) == span[0] + 1, 0, CERTAIN) if span[0] >= 0
                         else shapes.get(shape, np.log(UNSEEN)))
            if i:
                edges.append((first + i - 1, first + i))
                kinds.append(0)
            if hubs[key] != i:
                edges.append((first + hubs[key], first + i))
                kinds.append(1)
    out: list[list[Span]] = [[] for _ in texts]
    if spans:
        belief = np.array(unary)
        if edges:
            both = np.stack([chain, agree * np.eye(5)])
            belief = pass_messages(belief, np.array(edges), both[np.array(kinds)])
        for (owner, (kind, start, end)), b in zip(spans, belief):
            label = kind if kind >= 0 else int(b.argmax()) - 1
            if label >= 0:
                out[owner].append((label, start, end))
    return [sorted(s) for s in out]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id``, the pattern matches by kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``)
    and as ``base_spans``, and ``spans``, those and what the field adds. Spans are written
    kind:start:end in code points, end exclusive, by kind and start. A null text is an empty one;
    repeated rows are read alike."""
    docs = docs.select("doc_id", "text")
    shapes, chain = fit_potentials(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, slice_ in small_slices(batch.column("text")):
                texts = slice_.to_pylist()
                base = [pattern_spans(t or "") for t in texts]
                counts = [pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in range(4)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *counts,
                     pa.array([_written(b) for b in base]),
                     pa.array([_written(s) for s in label_texts(texts, shapes, chain)])],
                    ["doc_id", *[f"n_{k}" for k in KINDS], "base_spans", "spans"])

    return docs.mapInArrow(find, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
                           + ", base_spans string, spans string")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: pattern matches counted and as a digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS],
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")
