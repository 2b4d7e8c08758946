"""The prefix trie against a brute-force version, on made-up conversations."""

import collections
import hashlib
import random

from visitstar.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, ender string, n int"


def brute(conversations):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for number, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(number)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for prefix, found in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += children[prefix] == 0
            saved[prefix[:depth]] += (len(found) - 1) * len(prefix[-1][1]) if prefix else 0
    return sorted((min(found), len(p), min(members[p[:-1]]) if p else -1, len(found), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
                  for p, found in members.items())


def built(spark, conversations):
    rows = [(number, turns, "d", "e", 7) for number, turns in conversations]
    return sorted(tuple(-1 if v is None else v for v in row) for row in prefix_trie(
        spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())


def test_trie_matches_brute_force(spark):
    rng = random.Random(5)
    conversations = [(k, [(rng.choice("ab"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(12))])
                     for k in range(300)]
    conversations += [(300, None), (301, []), (302, [(None, None)]), (303, [("a", "x" * 100_000)]), (7, [("a", "é")])]
    assert built(spark, conversations) == brute(conversations)


def test_one_long_conversation_and_many_copies(spark):
    long = [("a", str(k)) for k in range(70)]
    conversations = [(k, long[:35]) for k in range(200)] + [(999, long)]
    assert built(spark, conversations) == brute(conversations)


def test_role_and_text_do_not_run_together(spark):
    conversations = [(1, [("a", "bc")]), (2, [("ab", "c")]), (3, [("a", "b"), ("c", "")])]
    assert built(spark, conversations) == brute(conversations)


def test_no_turns_and_no_conversations(spark):
    assert built(spark, [(4, [])]) == brute([(4, [])])
    assert built(spark, []) == []
    assert built(spark, [(None, [("a", "b")])]) == []
