"""Removal of repeated passages against a brute-force version, on made-up texts."""

import random

import pytest

from visitstar.llm import repeated_passages
from visitstar.llm.repeated_passages import remove_repeated_passages
from visitstar.llm.suffix_automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, doc long, shard string, passage int"


def brute(rows, width):
    seen, out = {}, []
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0))
    for k in order:
        words = (rows[k][1] or "").encode().split()
        for start in range(len(words) - width + 1):
            seen.setdefault(tuple(words[start:start + width]), rows[k][0])
    for number, text in rows:
        words, own, gone = (text or "").encode().split(), set(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start:start + width])
            if seen[window] != number or window in own:
                gone.update(range(start, start + width))
            own.add(window)
        out.append((-1 if number is None else number, len(words), len(gone),
                    b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


def removed(spark, rows, width):
    found = remove_repeated_passages(spark.createDataFrame([(*r, 5, "s", 1) for r in rows], SCHEMA).repartition(3), width)
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect())


def texts(seed):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(3, 40))] for _ in range(12)]
    rows = []
    for number in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages)[rng.randrange(4):] if rng.random() < 0.6 else [str(rng.random())] * rng.randrange(9)
        rows.append((number, rng.choice([" ", "\n", "\t \r"]).join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,shard_bytes", [(5, 1 << 20), (5, 700), (20, 2000), (1, 5000)])
def test_removal_matches_brute_force(spark, monkeypatch, width, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rows = texts(width)
    assert removed(spark, rows, width) == brute(rows, width)


def test_odd_rows(spark):
    line = " ".join(f"word{k}" for k in range(25))
    rows = [(1, None), (2, ""), (3, " \n"), (4, line), (4, line), (None, line), (None, "x " + line), (5, line + " é"),
            (6, "é" * 50_000), (7, "ha " * 30_000), (8, "ha " * 100), (-3, line.upper()), (9, line.upper() + " " + line)]
    assert removed(spark, rows, 20) == brute(rows, 20)
    assert removed(spark, [], 20) == []


def test_automaton_finds_every_known_stretch():
    rng = random.Random(2)
    passages = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 30))] for _ in range(8)]
    automaton = SuffixAutomaton(enumerate(passages))
    text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(500)]
    whole = [w for p in passages for w in [*p, b"|"]]
    for least in (1, 3, 5):
        found = dict(automaton.matches(text, least))
        for end in range(least, len(text) + 1):
            stretch = text[end - least:end]
            known = any(p[k:k + least] == stretch for p in passages for k in range(len(p) - least + 1))
            assert known == (end in found)
            assert not known or whole[found[end] - least + 1:found[end] + 1] == stretch
