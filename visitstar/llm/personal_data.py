"""Find personal data by combining weak labelers.

Fixed forms of e-mail addresses, IP addresses, card numbers and phone numbers are
always reported.  Looser candidates (local phone numbers, identity numbers, bank
accounts, spelled-out addresses, names) are judged by a classifier that needs no
labelled text:

1. three labelers - a strict pattern, a gazetteer and the words around - vote on
   every candidate of the corpus;
2. expectation-maximisation estimates from the votes alone how reliable each
   labeler is and how likely each candidate is personal data;
3. a logistic span classifier is trained on those probabilities and decides.

Only counts of vote and feature patterns reach the driver; their number is fixed
by the features, not by the data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.words import sliced

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "id_number", "account", "spelled_email", "person")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Common given names and titles, as a gazetteer for names of persons.
GIVEN_NAMES = ("James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David "
               "Barbara Richard Susan Joseph Jessica Thomas Sarah Charles Karen Hans Anna Peter "
               "Maria Jean Marie Pierre Sophie Carlos Lucia Juan Carmen Jose Ana").split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
# Words that announce personal data, and words that announce other numbers.
TELLING = re.compile(r"(?i)\b(?:call|phone|tel|mobile|fax|e-?mail|contact|reach|account|iban|ssn|"
                     r"passport|born|name|write to|telefon|téléphone|teléfono|konto|compte)\b")
OTHER = re.compile(r"(?i)\b(?:isbn|version|order|invoice|page|figure|table|item|serial|code|"
                   r"section|chapter|year|model|part)\b")
CONTEXT = 40

_LOOSE = {
    "local_phone": re.compile(r"(?<![0-9+.-])\(?0[0-9]{1,4}\)?(?:[\x20/.-][0-9]{2,5}){1,4}(?![0-9.-])"
                              r"|(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"),
    "id_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}"
                          r"(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
}
_SPELLED_AT = re.compile(r"[\[(]\x20?at\x20?[\])]")
_SPELLED = re.compile(r"[A-Za-z0-9._-]{1,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[A-Za-z0-9-]{1,64}"
                      r"(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?[A-Za-z]{2,16}|\.[A-Za-z]{2,16})")
_DIGIT = re.compile(r"[0-9]")
# Begins with a fixed word, which lets the search skip most of a text quickly.
_PERSON = re.compile(rf"(?:{'|'.join(sorted(TITLES + GIVEN_NAMES, key=len, reverse=True))})"
                     r"\.?(?:\x20[A-Z][a-zà-ÿ]{1,30}){1,2}")


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        parts, at = run.group().split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed forms, leftmost and non-overlapping per kind."""
    found = [(s, e, "email") for s, e in _emails(text)] if "@" in text else []
    found += [(s, e, "ip") for s, e in _ips(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match.group()) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], _ORDER[s[2]]))


def loose_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of candidates that overlap no span of ``taken`` or each other."""
    found = [(*m.span(), "person") for m in _PERSON.finditer(text)
             if m.start() == 0 or not text[m.start() - 1].isalnum()]
    if _DIGIT.search(text):
        found += [(*m.span(), kind) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]
    found += [(*m.span(), "spelled_email") for at in _SPELLED_AT.finditer(text)
              if (m := _SPELLED.search(text, max(0, at.start() - 65), at.end() + 150))]
    out, done, busy, k = [], 0, sorted(taken), 0
    for start, end, kind in sorted(found, key=lambda s: (s[0], -s[1])):
        while k < len(busy) and busy[k][0] < end:
            if busy[k][1] > start:
                break
            k += 1
        if start >= done and (k == len(busy) or busy[k][0] >= end):
            out.append((start, end, kind))
            done = end
    return out


def _strict(kind: str, value: str) -> int:
    """The pattern labeler: does the value keep the rules of its kind?"""
    digits = re.sub(r"[^0-9]", "", value)
    if kind in BASE_KINDS:
        return 1
    if kind == "account":
        return 1 if _iban(value) else -1
    if kind == "id_number":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" else 1
    if kind == "local_phone":
        return 1 if 9 <= len(digits) <= 12 else -1
    return 0


def _listed(kind: str, value: str) -> int:
    """The gazetteer labeler: known names, titles, endings and reserved ranges."""
    if kind == "person":
        words = value.replace(".", "").split()
        return 1 if words[0] in TITLES or words[0] in GIVEN_NAMES else 0
    if kind in ("email", "spelled_email"):
        return 1 if re.search(r"(?i)(?:com|net|org|edu|gov|info|de|fr|es|uk)$", value) else 0
    if kind == "ip":
        return -1 if value.startswith(("0.", "127.", "255.")) else 0
    return 0


def votes_and_features(text: str, start: int, end: int, kind: str) -> tuple[int, int, int, int]:
    """Votes of the pattern, gazetteer and context labelers, and the feature bits."""
    value, around = text[start:end], text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    telling, other = bool(TELLING.search(around)), bool(OTHER.search(around))
    strict, listed = _strict(kind, value), _listed(kind, value)
    context = 1 if telling and not other else -1 if other and not telling else 0
    bits = (strict > 0, strict < 0, listed > 0, listed < 0, telling, other,
            bool(re.search(r"[() /.-]", value)), end - start > 16)
    return strict, listed, context, sum(bit << i for i, bit in enumerate(bits))


FEATURES = 8


def estimate_votes(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of each vote pattern to be personal data, by expectation-maximisation.

    ``votes`` holds -1, 0 or 1 per labeler; reliabilities start from the assumption
    that labelers are right more often than wrong, which also steadies small corpora.
    """
    trust = np.array([[4.0, 2.0, 1.0], [1.0, 2.0, 4.0]])  # prior counts of votes -1, 0, 1 by truth
    posterior = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        share = (weight @ posterior + 1) / (weight.sum() + 2)
        logs = np.log([1 - share, share])[:, None].repeat(len(votes), 1)
        for j in range(votes.shape[1]):
            for truth, belief in enumerate((1 - posterior, posterior)):
                counts = np.array([(weight * belief)[votes[:, j] == v].sum() for v in (-1, 0, 1)])
                counts = counts / max(1.0, counts.sum() / 50) + trust[truth]
                logs[truth] += np.log(counts / counts.sum())[votes[:, j] + 1]
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return posterior


def _design(kinds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    flags = (bits[:, None] >> np.arange(FEATURES)) & 1
    return np.hstack([np.eye(len(KINDS))[kinds], flags]).astype(float)


def fit_span_classifier(patterns: list[tuple[str, int, int, int, int, int]]) -> np.ndarray:
    """Weights of the span classifier from counted (kind, votes, features, count) patterns."""
    if not patterns:
        return np.zeros(len(KINDS) + FEATURES)
    kinds = np.array([_ORDER[p[0]] for p in patterns])
    numbers = np.array([p[1:] for p in patterns], np.int64)
    weight = numbers[:, 4].astype(float)
    truth = estimate_votes(numbers[:, :3], weight)
    x, weight = _design(kinds, numbers[:, 3]), weight / weight.sum()
    theta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (truth - p)) - 1e-4 * theta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(theta))
        theta += np.linalg.solve(hessian, gradient)
    return theta


def span_probability(theta: np.ndarray, kind: str, bits: int) -> float:
    score = (_design(np.array([_ORDER[kind]]), np.array([bits])) @ theta)[0]
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train the span classifier on every candidate of the corpus."""
    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, int] = {}
        for batch in sliced(batches, "text"):
            for text in batch.column("text").to_pylist():
                if text:
                    fixed = fixed_spans(text)
                    for start, end, kind in fixed + loose_spans(text, fixed):
                        key = (kind, *votes_and_features(text, start, end, kind))
                        counts[key] = counts.get(key, 0) + 1
        columns = zip(*counts, strict=True) if counts else [[]] * 5
        kinds, *numbers = map(list, columns)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), *[pa.array(n, pa.int64()) for n in numbers],
             pa.array(list(counts.values()), pa.int64())],
            names=["kind", "strict", "listed", "context", "bits", "n"])

    names = ["kind", "strict", "listed", "context", "bits"]
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(
        patterns, "kind string, strict long, listed long, context long, bits long, n long"
    ).groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names)
    return fit_span_classifier([tuple(row) for row in counted.collect()])


class SpanFinder:
    """Personal data of single texts under a trained span classifier."""

    def __init__(self, theta: np.ndarray, least_probability: float = 0.5):
        self.theta, self.least_probability = theta, least_probability
        self._accepted: dict[tuple[str, int], bool] = {}

    def find(self, text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """(start, end, kind) of the fixed forms, and of all personal data, by start."""
        if not text:
            return [], []
        fixed = fixed_spans(text)
        spans = list(fixed)
        for start, end, kind in loose_spans(text, fixed):
            key = kind, votes_and_features(text, start, end, kind)[3]
            if key not in self._accepted:
                self._accepted[key] = span_probability(self.theta, *key) >= self.least_probability
            if self._accepted[key]:
                spans.append((start, end, kind))
        return fixed, sorted(spans, key=lambda s: (s[0], _ORDER[s[2]]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       theta: np.ndarray | None = None, least_probability: float = 0.5) -> DataFrame:
    """Personal data of each document: one row per row of ``docs``.

    Returns the id, ``fixed`` and ``spans``: arrays of (start, end, kind) in code
    points, end exclusive, by start.  ``fixed`` holds the fixed forms, ``spans``
    also what the classifier accepts.  Without ``theta`` the classifier is first
    trained on ``docs``.

    A NULL or empty text has no spans.  Repeated rows get equal results, NULL ids
    stay NULL, other columns are ignored.
    """
    theta = train(docs, text_col) if theta is None else theta
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(theta, least_probability)
        for batch in sliced(batches, "text"):
            fixed_out, all_out = [], []
            for text in batch.column("text").to_pylist():
                for out, rows in zip((fixed_out, all_out), finder.find(text), strict=True):
                    out.append([{"start": s, "end": e, "kind": k} for s, e, k in rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fixed_out, span), pa.array(all_out, span)],
                names=["id", "fixed", "spans"])

    spans = "array<struct<start:long,end:long,kind:string>>"
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(find, f"id {id_type}, fixed {spans}, spans {spans}").withColumnRenamed("id", id_col)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed forms, their digest, and all spans as text."""
    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span replaced by ``[KIND]``; overlapping spans by the first one's."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[KIND]``; ``n_chars`` follows.

    Every row is masked by its own text, so NULL and repeated ids do no harm.  Rows
    without personal data, NULL and empty texts among them, stay as they are.
    """
    theta = train(docs)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(theta)
        for batch in sliced(batches, "text"):
            texts = batch.column("text").to_pylist()
            found = [finder.find(text)[1] for text in texts]
            changed = {"text": [masked(t, s) if s else t for t, s in zip(texts, found, strict=True)]}
            if "n_chars" in batch.schema.names:
                sizes = batch.column("n_chars").to_pylist()
                changed["n_chars"] = [len(t) if s else n for t, s, n in zip(changed["text"], found, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(changed[f.name], f.type) if f.name in changed else batch.column(f.name)
                 for f in batch.schema], schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
