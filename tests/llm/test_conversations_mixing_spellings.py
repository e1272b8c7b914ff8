"""Conversation repair, source mixing and spelling variants against brute force over small rows that the tests build."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from agrolake.llm import conversations, mixing, spellings
from agrolake.llm.conversations import repair_conversations, repair_reports, repaired_turns
from agrolake.llm.mixing import cycled_weights, mix_sources, training_documents
from agrolake.llm.spellings import letter_runs, spelling_variants


def cheapest_repair(turns):
    """All edits of every turn with up to two inserted turns between them; fits only very short conversations."""
    faults, seen = [], set()
    for role, text in turns:
        faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen
                      else "" if text.rstrip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    paths = {(0, "", "")}
    for (role, text), fault in zip([*turns, ("", "")], [*faults, None]):
        after = set()
        for cost, letters, roles in paths:
            for inserted in ("", "u", "a", "ua", "au"):
                here = (cost + 3 * len(inserted), letters + "I" * len(inserted), roles + inserted)
                if fault is None:
                    after.add(here)
                    continue
                after.add((here[0] + 4, here[1] + "D", here[2]))
                if fault in ("", "truncated"):
                    extra = 3 * (fault == "truncated")
                    after.add((here[0] + extra, here[1] + "K", here[2] + role[:1].ljust(1, "?")))
                    after |= {(here[0] + 3 + extra, here[1] + "R", here[2] + new) for new in "ua"}
        paths = after
    for cost, letters, roles in paths:
        body = roles[1:] if roles[:1] == "s" else roles
        if (not roles or body) and body == "ua" * (len(body) // 2):
            best = min(best or (cost, letters, roles), (cost, letters, roles))
    return best[:2], Counter(fault for fault in faults if fault)


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    """The chat turns are made up for the test."""
    rng = random.Random(3)
    chats = [[(rng.choice(("user", "assistant", "user", "assistant", "system", "", "tool")),
               rng.choice(("Yes.", "No!", "Why", "é?  ", " ", "", "a\nb."))) for _ in range(rng.randrange(1, 5))] for _ in range(150)]
    rows = [(i, 2 * turn, role or None, text or None, "x") for i, chat in enumerate(chats) for turn, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    repairs = repair_conversations(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string"))
    found = {r.id: r for r in repair_reports(repairs).collect()}
    turns = defaultdict(list)
    for row in repaired_turns(repairs).orderBy("id", "place").collect():
        turns[row.id].append(f"{row.role}:{row.text}")
    assert sorted(found) == list(range(len(chats)))
    for i, chat in enumerate(chats):
        (cost, audit), faults = cheapest_repair(chat)
        row = found[i]
        assert (row.cost, row.audit) == (cost, audit), chat
        assert (row.blank, row.duplicate, row.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert row.gaps == len(chat) - 1
        assert row.sha256 == hashlib.sha256("\n".join(turns[i]).encode()).hexdigest()


def test_long_conversations_are_repaired_alike_however_often_edits_are_settled(monkeypatch):
    """The chat turns are made up for the test."""
    rng = random.Random(4)
    chat = [(rng.choice(("user", "assistant", "?")), f"{i}{rng.choice('.!,')}") for i in range(700)]
    results = []
    for width in (1, 10**9):
        monkeypatch.setattr(conversations, "SETTLED_WIDTH", width)
        repair = conversations.Repair()
        edits = [edit for turn, (role, text) in enumerate(chat)
                 for edit in repair.add(turn, role, text, "truncated" if text[-1] == "," else None)]
        results.append(edits + list(repair.finish()))
    assert results[0] == results[1]
    *edits, report = results[0]
    assert report[-1]["audit"] == "".join(edit[1] for edit in edits)
    kept = [role for _, edit, _, role, _, _ in edits if edit != "D"]
    assert kept == ["user", "assistant"] * (len(kept) // 2)


def test_turns_without_a_number_come_first_and_empty_tables_give_nothing(spark):
    """The chat turns are made up for the test."""
    schema = "conv_id string, turn long, role string, text string"
    rows = [("a", 4, "assistant", "Hi."), ("a", None, "user", "Hello."), ("b", None, "user", " "), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, schema)
    found = {r.id: (r.gaps, r.audit, r.cost) for r in repair_reports(repair_conversations(spark, turns)).collect()}
    assert found == {"a": (0, "KK", 0), "b": (0, "D", 4)}
    assert repair_conversations(spark, turns.where("turn > 9")).count() == 0


def test_sources_reach_their_targets_and_follow_their_schedules(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SPAN_ROWS", 50)
    rng = random.Random(5)
    rows = [(i, " ".join("x" * rng.randrange(1, 60)).strip(), rng.choice("aaaabc")) for i in range(1500)]
    rows += [(1500, None, "a"), (1501, " \n", "d"), (1502, "one two", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    mixture = mix_sources(spark, docs, cycled_weights(docs, (3, 1, 2), (-0.5, 0.5, 0.0)), share=1.5)
    reads = mixture.collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    # Source a stops at its double only if its share by weight is above it; b and c take the rest by weight.
    total, weights = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    target, open_sources = {}, set(weights)
    while True:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if 2 * sizes[s] <= level * weights[s]}
        if not full:
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        open_sources -= full
    target |= {s: level * weights[s] for s in open_sources}
    taken, per_document = Counter(), Counter()
    for read in reads:
        taken[read.source] += read.words
        per_document[read.id] += read.words
        assert read.target == pytest.approx(target[read.source]) and read.source_size == sizes[read.source]
        assert per_document[read.id] <= 2 * read.size
    assert {s: taken[s] for s in target} == {s: round(t) for s, t in target.items()}
    assert {read.id for read in reads} == set(range(1503))
    positions = [read.position for read in reads if read.words]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    # A tilt of -0.5 reads 1.5 t - 0.5 t² of the words by time t, one of 0.5 reads 0.5 t + 0.5 t².
    for source, tilt in (("a", -0.5), ("b", 0.5), ("c", 0.0)):
        half = sum(read.words for read in reads if read.source == source and read.words and read.position < 0.5)
        assert half / taken[source] == pytest.approx(0.5 - tilt / 4, abs=0.02)
    assert [r.words for r in training_documents(docs, mixture).collect()] == [r.words for r in reads if r.words]
    again = mix_sources(spark, docs.repartition(7), cycled_weights(docs, (3, 1, 2), (-0.5, 0.5, 0.0)), share=1.5)
    assert again.collect() == reads


def test_mixing_no_documents_gives_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(spark, docs, cycled_weights(docs, (1,), (0.0,))).count() == 0


def one_edit_away(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spellings, "PART_WORDS", 7)
    rng = random.Random(6)
    counts = Counter({"".join(rng.choice("abcé") for _ in range(rng.randrange(3, 9))): rng.randrange(1, 90) for _ in range(900)})
    counts |= {"x" * 3000: 3, "x" * 3001: 7, "x" * 2999 + "y": 3}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(
        spark, spark.createDataFrame(rows, "word string, n int")).collect()}
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = defaultdict(list)
    for a, b in itertools.combinations(words, 2):
        if one_edit_away(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    expected = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    assert found == expected
    assert spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Été-ÀB c\U0001F600D", "x"), (2, None, "y")], "doc_id long, text string, word string")
    assert [r.word for r in letter_runs(docs).collect()] == ["Été", "Àb", "c", "d"]
