"""Conversation trees, resharding and spelling variants against plain versions, on rows made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from lodgewise.llm import conversation_tree, resharding, spelling_variants
from lodgewise.sources.store import new_scratch

TURNS = "conv_id long, turn long, role string, text string, depth string, key long"


def tree_by_hand(conversations):
    """Every node of the tree, from all conversations at once."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for run, convs in members.items():
        subtree = [other for other in members if other[:len(run)] == run]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(run))
        rows.append((
            min(convs), len(run), min(members[run[:-1]]) if run else None, len(convs),
            sum(len(other) == len(run) + 1 for other in subtree),
            sum(not any(len(more) == len(other) + 1 and more[:-1] == other for more in members) for other in subtree),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in subtree if other),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_conversation_tree_matches_all_prefixes(spark, monkeypatch, few):
    monkeypatch.setattr(conversation_tree, "FEW", few)
    monkeypatch.setattr(conversation_tree, "IDS_IN_PIECE", 7)
    rng = random.Random(few)
    # Made-up chats: random short turns, one popular dialogue, one long conversation.
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "hi", "hi there"])) for _ in range(rng.randrange(1, 6))]
                     for c in range(60)}
    conversations |= {c: [("u", "popular"), ("a", "answer")] for c in range(100, 130)}
    conversations[200] = [("u", "popular")] + [("u", f"step {i}") for i in range(40)]
    rows = [(c, t or None, role, text or None, "x", 1)
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "u", "nobody's", "x", 1))
    rng.shuffle(rows)
    conversations |= {300: [], 301: []}
    ids = spark.createDataFrame([(300,), (301,), (5,), (None,)], "conv_id long")
    found = conversation_tree.conversation_tree(spark.createDataFrame(rows, TURNS), ids)
    assert sorted((tuple(r) for r in found.collect()), key=str) == tree_by_hand(conversations)


def test_turns_that_repeat_and_empty_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_tree.conversation_tree(none).count() == 0
    twice = spark.createDataFrame([(1, None, None, None, "x", 1), (1, None, None, None, "x", 1)], TURNS)
    found = conversation_tree.conversation_tree(twice).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.saved_tokens) for r in found] == [(0, 1, 0), (1, 1, 0), (2, 1, 0)]


def test_cheapest_flow_moves_the_least():
    rng = random.Random(2)
    for _ in range(60):
        old = {i: rng.randrange(30) for i in range(rng.randrange(1, 6))}
        total, n = sum(old.values()), rng.randrange(1, 6)
        new = {j: total // n + (j < total % n) for j in range(n)}
        flow = resharding.cheapest_flow(old, new)
        for i in old:
            assert sum(amount for (a, _), amount in flow.items() if a == i) == old[i]
        for j in new:
            assert sum(amount for (_, b), amount in flow.items() if b == j) == new[j]
        stay = sum(min(old.get(j, 0), new[j]) for j in new)
        assert sum(amount for (a, b), amount in flow.items() if a != b) == total - stay


def test_flow_takes_back_an_early_choice():
    prices = {(0, 0): 1, (0, 1): 2, (1, 0): 1, (1, 1): 9}
    flow = resharding.cheapest_flow({0: 5, 1: 5}, {0: 5, 1: 5}, lambda old, new: prices[old, new])
    assert flow == {(0, 1): 5, (1, 0): 5}
    with pytest.raises(ValueError, match="can't hold"):
        resharding.cheapest_flow({0: 2}, {0: 1})


def test_documents_move_to_equal_shards_and_stay_whole(spark):
    rng = random.Random(4)
    rows = [(i, "é" * rng.randrange(400), i % 3 if i % 2 else 0, "s") for i in range(400)]
    rows += [(5, None, 7, "s"), (5, None, 7, "s"), (None, "", 1, "s"), (900, "long " * 20_000, 2, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, block string")
    before = resharding.store_in_shards(docs, docs["old"], new_scratch(spark, "test-shards"))
    after = resharding.reshard(before, {0: 4, 1: 1, 2: 6, 3: 1})
    assert sorted(map(str, before.read().drop("shard").collect())) == sorted(map(str, docs.collect()))
    assert sorted(map(str, after.read().drop("shard").collect())) == sorted(map(str, docs.collect()))
    sizes = Counter()
    for row in after.read().select("shard", resharding.document_size().alias("size")).collect():
        sizes[row.shard] += row["size"]
    total = sum(sizes.values())
    for shard, share in {0: 4, 1: 1, 2: 6, 3: 1}.items():
        assert abs(sizes[shard] - total * share / 12) < 200
    # The shard that only received documents kept its files.
    kept = {part for part in before.parts if part in after.parts}
    was, now = ({(r.doc_id, r.text): r.shard for r in corpus.read().collect()} for corpus in (before, after))
    assert kept == {(0, s) for _, s in before.parts} - {(0, was[row]) for row in was if was[row] != now[row]}
    slots = defaultdict(list)
    for row in resharding.with_slots(after.read().select("doc_id", "text", "shard")).collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert resharding.reshard(after, {0: 4, 1: 1, 2: 6, 3: 1}).read().count() == len(rows)


def test_no_documents_no_shards(spark):
    none = spark.createDataFrame([], "doc_id long, text string, shard int")
    stored = resharding.store_in_shards(none, none["shard"], new_scratch(spark, "test-shards"))
    moved = resharding.reshard(stored, 4).read()
    assert (moved.count(), moved.columns) == (0, ["doc_id", "text", "shard"])


def one_edit_apart(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))


@pytest.mark.parametrize("shortest", [1, 5])
def test_spelling_variants_match_all_pairs(spark, shortest):
    rng = random.Random(shortest)
    counts = {}
    for _ in range(700):
        counts["".join(rng.choice("aabé") for _ in range(rng.randrange(1, 9)))] = rng.choice([1, 2, 3, 4, 7, 9, 15, 40])
    occurrences = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("", 1), ("", 1)]
    words = spark.createDataFrame(occurrences, "word string, n long")
    known = {w: n for w, n in counts.items() if len(w) >= shortest and n >= 3}
    near = {w: [o for o in known if one_edit_apart(w, o)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda o: (-known[o], o), default=None)
        form[w] = best if best and known[best] >= 2 * n else None
    wanted = []
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        wanted.append((w, form[w], root, n, len(near[w]), known.get(form[w])))
    found = spelling_variants.spelling_variants(words, min_length=shortest)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder_ÀB-c 12x×y"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling_variants.letter_runs(docs).collect()) == ["c", "x×y", "Àb", "Ünder"]
    assert spelling_variants.spelling_variants(spelling_variants.letter_runs(docs.limit(0))).count() == 0
