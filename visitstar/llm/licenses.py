"""Find licence notices and evaluate licence expressions.

An Aho-Corasick automaton over words finds notice phrases ("Apache License")
and the identifier tag ("SPDX-License-Identifier").  What follows a tag on its
line is a licence expression; a shunting-yard parser evaluates its ``AND``,
``OR`` and ``WITH`` operators to the obligations a reader ends up with.

Obligation levels run from 0 (no licence found) to 1 (use is restricted):
``AND`` takes the stricter side, ``OR`` the milder one, and ``WITH`` an exception
halves what copyleft asks for.  A document's score is its strictest notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitstar.llm.words import letter_word_spans, letter_words, sliced, text_bytes

# Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further notice phrases, with their labels.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc0 1 0": "cc0",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "reserved",
}

TAG = "spdx license identifier"

# Obligation level of each licence family.
OBLIGATION = {
    "cc0": 0.1, "unlicense": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "bsl": 0.2, "zlib": 0.2,
    "apache": 0.2, "cc-by": 0.3, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6,
    "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN_OBLIGATION = 0.9

_FAMILIES = sorted(OBLIGATION, key=len, reverse=True)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


def family(identifier: str) -> str:
    """The licence family of an identifier: ``GPL-3.0-only`` is ``gpl``."""
    name = identifier.lower()
    for known in _FAMILIES:
        if name == known or name.startswith((known + "-", known + "+")):
            return known
    return name


def parse_expression(text: str) -> tuple[list[str], float] | None:
    """Licence families of an expression and its obligation level.

    Operators may be in either case.  Reading stops where the text stops being
    an expression; what was complete up to there counts.  Returns None when the
    text does not begin with an expression.
    """
    values: list[tuple[frozenset[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        right, left = values.pop(), values.pop()
        if operator == "WITH":
            values.append((left[0], left[1] / 2 if left[1] > 0.3 else left[1]))
        else:
            pick = max if operator == "AND" else min
            values.append((left[0] | right[0], pick(left[1], right[1])))

    operand_next, position = True, 0
    while match := _TOKEN.search(text, position):
        if text[position:match.start()].strip():
            break
        token = match.group()
        if operand_next:
            if token == "(":
                operators.append(token)
            elif token == ")" or token.upper() in _PRECEDENCE:
                break
            elif operators and operators[-1] == "WITH":
                values.append((frozenset(), 0.0))
                operand_next = False
            else:
                name = family(token.rstrip("."))
                values.append((frozenset([name]), OBLIGATION.get(name, UNKNOWN_OBLIGATION)))
                operand_next = False
        elif token == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif token.upper() in _PRECEDENCE:
            level = _PRECEDENCE[token.upper()]
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= level:
                apply()
            operators.append(token.upper())
            operand_next = True
        else:
            break
        position = match.end()
    if operand_next:  # an operator or "(" at the end has nothing to its right
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    if not values:
        return None
    return sorted(values[-1][0]), values[-1][1]


class NoticeIndex:
    """Automaton over the words of notice phrases and of the identifier tag."""

    def __init__(self):
        self.ids: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        phrases = {**dict.fromkeys(BASE_PHRASES, "base"), **dict.fromkeys(NOTICE_PHRASES, "notice"),
                   TAG: "tag"}
        labels = {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}
        for phrase, kind in phrases.items():
            words = phrase.encode().split()
            key = tuple(self.ids.setdefault(w, len(self.ids) + 1) for w in words)
            self.automaton.add_word(key, (len(words), kind, labels[phrase]))
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> list[tuple[int, int, str, str]]:
        """(first word, end word, kind, label) of every phrase that occurs."""
        if not words:
            return []
        get = self.ids.get
        return [(end + 1 - size, end + 1, kind, label) for end, (size, kind, label)
                in self.automaton.iter(tuple([get(w, 0) for w in words]))]


def _scan_text(index: NoticeIndex, data: bytes) -> dict:
    words = letter_words(data)
    hits = index.scan(words)
    starts = [start for start, _, kind, _ in hits if kind == "base"]
    base = {label for _, _, kind, label in hits if kind == "base"}
    labels = base | {label for _, _, kind, label in hits if kind == "notice"}
    expressions, levels = [], []
    tags = [(start, end) for start, end, kind, _ in hits if kind == "tag"]
    if tags:
        places = letter_word_spans(data)
        # an expression ends with its line or at the next tag
        stops = [places[start][0] for start, _ in tags[1:]] + [len(data)]
        for (_, end), stop in zip(tags, stops, strict=True):
            begin = places[end - 1][1]
            newline = data.find(b"\n", begin, stop)
            text = data[begin:stop if newline < 0 else newline].decode("utf-8", "replace").lstrip(": \t")
            if parsed := parse_expression(text):
                expressions.append(text.strip())
                levels.append(parsed[1])
                labels.update(parsed[0])
    # families named by notices count in full; those of expressions as evaluated
    noticed = base | {label for _, _, kind, label in hits if kind == "notice"}
    levels += [OBLIGATION[label] for label in noticed]
    return {"n_words": len(words), "n_base": len(starts),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
            "score": max(levels, default=0.0), "expressions": expressions}


_SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("expressions", pa.list_(pa.string())),
])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of each document: one row per row of ``docs``.

    Returns the id, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word``/``last_word`` (their smallest and largest start, words counted
    from 0, NULL without any), ``base_labels`` and ``labels`` (sorted and
    comma-joined), ``score`` (obligation level, 0 to 1) and the ``expressions``
    found behind identifier tags.

    A NULL or empty text has no words, empty labels and score 0.  Repeated rows
    get equal results, a NULL id stays NULL, other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex()
        for batch in sliced(batches, "text"):
            rows = [_scan_text(index, text_bytes(t)) for t in batch.column("text").to_pylist()]
            found = pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found.columns],
                                             names=["id", *_SCHEMA.names])

    return source.mapInArrow(scan, (
        f"id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, expressions array<string>"
    )).withColumnRenamed("id", id_col)
