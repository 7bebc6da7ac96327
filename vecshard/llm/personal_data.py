"""Find personal data: fixed patterns, and spans chosen by a semi-Markov random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their plain
forms. The model looks at whole spans of up to six words around digits and @ signs. It
scores each span as each kind by features of the span and the word before it. Dynamic
programming then picks the best cut of the words into spans, so boundaries and kinds are
chosen together. It finds other written forms, such as phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vecshard.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
MOST_WORDS = 6
AROUND = 4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain, in time proportional to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _LOCAL.match(text, begin - 1, begin):
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            yield begin, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", max(done, at + 1))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as start, number of the kind and end, sorted. A match that fails its check is dropped."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


_SHAPES = [re.compile(p) for p in (
    r"\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}", r"0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}", r"00[1-9][0-9 -]{8,16}",
    r"[A-Za-z0-9._%+-]+ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+",
    r"(?:[0-9]{4}[ .-]){3}[0-9]{4}", r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}", r"[0-9]+", r"[^@ ]+@[^@ ]+\.[^@ ]+",
    r"\+[0-9]{1,3} [0-9 ().-]+[0-9]", r"[^@]*[A-Za-z][^@]*")]
_CUES = {"email": ("mail", "email", "e-mail", "write"), "ip": ("ip", "host", "address", "server"), "card": ("card", "visa", "credit"), "phone": ("phone", "call", "tel", "mobile", "fax")}
_FEATURES = 1 + len(_SHAPES) + len(KINDS) + 6


def _features(span: str, before: str) -> np.ndarray:
    """Features of a whole span and the word before it."""
    digits = _NOT_DIGIT.sub("", span)
    cue = before.lower().strip(".:,;()")
    return np.array([1, *(bool(p.fullmatch(span)) for p in _SHAPES), *(cue in _CUES[k] for k in KINDS),
                     len(digits) < 7, 7 <= len(digits) <= 12, 13 <= len(digits) <= 19, len(digits) >= 13 and luhn(digits), " " in span, "@" in span or "at" in span], float)


def _segments(words: list[str]) -> list[tuple[int, int, np.ndarray]]:
    """Spans of words that could be an entity: begin, end, features. They hold 7 digits or an at sign."""
    out = []
    for i in range(len(words)):
        for j in range(i + 1, min(i + MOST_WORDS, len(words)) + 1):
            span = " ".join(words[i:j]).strip(".,;:!?\"'")
            if sum(c.isdecimal() for c in span) >= 7 or "@" in span or "(at)" in span or "[at]" in span:
                out.append((i, j, _features(span, words[i - 1] if i else "")))
    return out


def _scores(segments: list, weights: np.ndarray) -> np.ndarray:
    return np.array([s[2] for s in segments]).reshape(-1, _FEATURES) @ weights.T


def decode(words: list[str], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Best cut of the words: entities as first word, end and kind. Words outside entities score 0."""
    segments = _segments(words)
    best, back = np.zeros(len(words) + 1), [None] * (len(words) + 1)
    by_end: dict[int, list] = {}
    for (i, j, _), s in zip(segments, _scores(segments, weights)):
        by_end.setdefault(j, []).append((i, int(s.argmax()), float(s.max())))
    for j in range(1, len(words) + 1):
        best[j] = best[j - 1]
        for i, kind, s in by_end.get(j, ()):
            if best[i] + s > best[j]:
                best[j], back[j] = best[i] + s, (i, j, kind)
    found, j = [], len(words)
    while j:
        if back[j]:
            found.append(back[j])
        j = back[j][0] if back[j] else j - 1
    return found[::-1]


def _gradient(segments: list, truth: set, n: int, weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of one example: features of the true spans less their expectation."""
    scores = _scores(segments, weights)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0
    inner = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
    ends, begins = {}, {}
    for k, (i, j, _) in enumerate(segments):
        ends.setdefault(j, []).append(k), begins.setdefault(i, []).append(k)
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[segments[k][0]] + inner[k] for k in ends.get(j, ()))])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[segments[k][1]] + inner[k] for k in begins.get(i, ()))])
    out = np.zeros_like(weights)
    for k, (i, j, features) in enumerate(segments):
        chance = np.exp(ahead[i] + scores[k] + behind[j] - ahead[n])
        out -= chance[:, None] * features
        for kind in range(len(KINDS)):
            if (i, j, kind) in truth:
                out[kind] += features
    return out


def _examples(n: int, seed: int) -> Iterator[tuple[list[str], set]]:
    """Made-up snippets with labelled entities among numbers that are none."""
    rng = np.random.default_rng(seed)
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    name = lambda: "".join(rng.choice(list("abcdeilmnorst"), rng.integers(3, 9)))
    area = lambda: str(rng.integers(200, 999))
    def card(right: bool) -> str:
        number = digits(15)
        last = next(d for d in "0123456789" if luhn(number + d))
        number += last if right else str((int(last) + 1 + rng.integers(9)) % 10)
        return " ".join(re.findall("....", number)) if rng.random() < 0.5 else number
    makers = [lambda: (3, f"({area()}) {digits(3)}-{digits(4)}"), lambda: (3, f"{area()}-{digits(3)}-{digits(4)}"), lambda: (3, f"0{digits(3)} {digits(3)} {digits(4)}"),
              lambda: (3, f"+1 ({area()}) {digits(3)}-{digits(4)}"), lambda: (0, f"{name()}.{digits(2)}@{name()}.com"), lambda: (0, f"{name()} (at) {name()}.org"),
              lambda: (1, ".".join(str(rng.integers(0, 256)) for _ in range(4))), lambda: (2, card(True)), lambda: (None, card(False)),
              lambda: (None, digits(rng.integers(7, 25))), lambda: (None, f"{digits(4)} {digits(4)}"), lambda: (None, f"{digits(5)}.{digits(3)}.{digits(2)}"), lambda: (None, f"{digits(4)}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}")]
    for _ in range(n):
        words, truth = [], set()
        for _ in range(rng.integers(1, 3)):
            words += [name() for _ in range(rng.integers(1, 4))]
            kind, text = makers[rng.integers(len(makers))]()
            if kind is not None and rng.random() < 0.3:
                words.append(str(rng.choice(_CUES[KINDS[kind]])))
            parts = text.split(" ")
            if kind is not None:
                truth.add((len(words), len(words) + len(parts), kind))
            words += parts
        yield words + [name()], truth


@lru_cache
def trained_weights(examples: int = 400, rounds: int = 25, seed: int = 5) -> np.ndarray:
    """Weights of each kind, fitted by gradient ascent on made-up examples."""
    data = [(_segments(w), t, len(w)) for w, t in _examples(examples, seed)]
    weights, scale = np.zeros((len(KINDS), _FEATURES)), np.full((len(KINDS), _FEATURES), 1e-6)
    for _ in range(rounds):
        for at in range(0, examples, 20):
            step = sum(_gradient(*x, weights) for x in data[at: at + 20]) - 0.01 * weights
            scale += step**2
            weights = weights + 0.7 * step / np.sqrt(scale)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Entities the model finds near words with a digit or an at sign, as start, kind and end."""
    if not re.search(r"[0-9@]|[(\[]at[)\]]", text):
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    wanted = [i for i, (a, b) in enumerate(words) if re.search(r"[0-9@]|[(\[]at[)\]]", text[a:b])]
    found, done, k = [], 0, 0
    while k < len(wanted):
        first = last = wanted[k]
        while k < len(wanted) and wanted[k] <= last + AROUND:
            last, k = wanted[k], k + 1
        low, high = max(done, first - AROUND), min(len(words), last + AROUND + 1)
        part = [text[a:b] for a, b in words[low:high]]
        for i, j, kind in decode(part, weights):
            a, b = words[low + i][0], words[low + j - 1][1]
            span = text[a:b]
            a += len(span) - len(span.lstrip(".,;:!?\"'"))
            found.append((a, kind, a + len(span.strip(".,;:!?\"'"))))
        done = high
    return found


def _write(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text, one row per input row.

    Returns ``doc_id``, pattern matches per kind (``n_email, n_ip, n_card, n_phone``),
    ``base_sha256`` of their list, and ``spans`` with those the model adds where no
    pattern matches. Positions count code points, the end is exclusive. A null or empty
    text has no spans. An empty table gives an empty result.
    """
    weights = trained_weights()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                counts, hashes, spans = [], [], []
                for text in batch.column("text")[first:last].to_pylist():
                    base = plain_spans(text or "")
                    added = [x for x in model_spans(text or "", weights) if all(x[2] <= a or b <= x[0] for a, _, b in base)]
                    counts.append([sum(s[1] == k for s in base) for k in range(len(KINDS))])
                    hashes.append(hashlib.sha256(_write(base).encode()).hexdigest())
                    spans.append(_write(sorted(base + added)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(hashes), pa.array(spans)],
                                                 ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id BIGINT, n_email BIGINT, n_ip BIGINT, n_card BIGINT, n_phone BIGINT, base_sha256 STRING, spans STRING")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in ``documents``."""
    return find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
