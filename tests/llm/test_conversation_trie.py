"""The conversation trie against one built by plain loops, on made-up chats with gaps, repeats and odd ids."""

import hashlib
import random
import re
import zlib

import pytest

from fundlens.llm.conversation_trie import numbered_turns, prefix_trie, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name_a int"


def brute_force(rows, shared):
    chats = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    if shared:
        whole = dict(chats)
        for conv in chats:
            h = zlib.crc32(str(conv).encode()) % 4
            chats[conv] = whole.get(conv - conv % 20, [])[:h] + whole[conv][h:]
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    result = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(prefix))
        result.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                       sum(len(p) == len(prefix) + 1 for p in below), sum(p not in children for p in below), saved,
                       hashlib.sha256(ends.encode()).hexdigest()))
    return result


def made_up_chats(seed):
    """Chats drawn from few made-up texts, so that many begin alike; one is much longer than the others."""
    draw = random.Random(seed)
    texts = ["yes", "no thanks", "", None, "a b c\td", "long " * 40]
    rows = []
    for conv in [*range(0, 60), 1000, 1007, 5_000_000_000]:
        if conv in (20, 41):
            continue  # no source for the conversations from 21 to 39
        for turn in range(75 if conv == 13 else draw.randrange(1, 9)):
            rows.append((conv, turn if draw.random() < 0.95 else None, draw.choice(["user", "user", None]), draw.choice(texts[: 2 + conv % 5]), "x", 1))
    return rows + rows[:5]


@pytest.mark.parametrize("shared", [False, True])
def test_trie_matches_plain_loops(spark, shared):
    rows = made_up_chats(3)
    found = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    nodes = prefix_trie(*(with_shared_openings(*found) if shared else found))
    assert sorted(map(tuple, nodes.collect()), key=str) == sorted(brute_force(rows, shared), key=str)


def test_many_members_are_hashed_in_order(spark):
    rows = [(conv, 0, "user", "same", None, None) for conv in range(1500)]
    nodes = prefix_trie(*numbered_turns(spark.createDataFrame(rows, SCHEMA))).orderBy("depth").collect()
    assert [(n.conv_id, n.n_convs, n.n_leaves, n.saved_tokens) for n in nodes] == [(0, 1500, 1, 1499), (0, 1500, 1, 1499)]
    assert nodes[1].ends_sha256 == hashlib.sha256(",".join(map(str, range(1500))).encode()).hexdigest()


def test_no_conversations_and_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost", None, None)], SCHEMA)
    assert prefix_trie(*with_shared_openings(*numbered_turns(rows))).collect() == []
