"""Document operators on small tables made up for the tests, odd rows included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from edrflow.llm import near_copies
from edrflow.llm.attention import PARTS, AttentionModel, _subwords, score_texts, train_model, word_ids
from edrflow.llm.byte_pairs import share_rank_file
from edrflow.llm.language import fit_language_model, identify_languages, in_share
from edrflow.llm.mixing import mix_sources
from edrflow.llm.near_copies import SHINGLE, are_near, banded_distance, near_copy_classes, order_sketches
from edrflow.llm.quotes import reply_conversations
from edrflow.llm.rules import fit_rules, score_quality
from edrflow.llm.words import split_words
from pyspark import SparkFiles
from pyspark.sql import functions as F


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, words, edits, pool):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [rng.choice(pool)], [words[at], rng.choice(pool)]])
    return words


def test_banded_distance_equals_full_matrix():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.randint(0, 4) for _ in range(rng.randint(1, 14))]
        b = edited(rng, a, rng.randint(0, 3), range(5)) if rng.random() < 0.6 and len(a) > 3 else [rng.randint(0, 4) for _ in range(rng.randint(0, 14))]
        for limit in (1, 2, 5, 20):
            assert banded_distance(a, b, limit) == min(distance(a, b), limit + 1)
        near = distance(a, b) <= int(max(len(a), len(b)) * 0.2 + 1e-9)
        assert are_near(np.array(a, np.uint32), np.array(b, np.uint32)) == near


def test_near_copies(spark):
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(3000)]
    rows, group = [(0, None), (1, ""), (2, "a b"), (3, "a b"), (4, "a c"), (5, None)], {}
    for g in range(30):
        base = [rng.choice(pool) for _ in range(rng.randint(60, 300))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            group[len(rows)] = g
            rows.append((len(rows), " ".join(edited(rng, base, rng.randint(0, len(base) // 50), pool))))
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, label int")
    got = {r.doc_id: (r.class_id, r.kept) for r in near_copy_classes(docs).collect()}
    least = {}
    for i, g in group.items():
        least.setdefault(g, i)
    want = {i: least[g] for i, g in group.items()} | {0: 0, 1: 0, 5: 0, 2: 2, 3: 2, 4: 4}
    assert got == {i: (c, i == c) for i, c in want.items()}
    assert near_copy_classes(docs.limit(0)).count() == 0


def test_near_copies_with_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(5, text), (5, "another text"), (5, text), (None, text + " more"), (None, "alone"), (None, "alone"), (7, "w " * 50_000), (3, "w " * 49_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((str(r.doc_id), str(r.class_id), r.kept) for r in near_copy_classes(docs).collect())
    want = [(5, 5, True)] * 3 + [(None, 5, False), (None, None, True), (None, None, True), (7, 3, False), (3, 3, True)]
    assert got == sorted((str(i), str(c), k) for i, c, k in want)


def test_near_copies_link_like_all_pairs_that_share_a_sketch(spark):
    rng = random.Random(9)
    pool = [f"w{i}" for i in range(5000)]
    original = [rng.choice(pool) for _ in range(200)]
    texts = [" ".join(rng.choice(pool) if rng.random() < 0.11 else w for w in original) for _ in range(150)]
    words = split_words(pa.array(texts), lower=True)
    sketches = order_sketches(words.sequence_keys(SHINGLE)[words.inside(SHINGLE)], np.arange(len(texts) + 1) * (200 - SHINGLE + 1))
    codes = (words.keys >> np.uint64(32)).astype(np.uint32).reshape(len(texts), 200)
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and (sketches[i] == sketches[j]).any() and are_near(codes[i], codes[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()} == dict(enumerate(label))


def test_near_copies_outside_a_class_join_it_by_one_link(spark, monkeypatch):
    rng = random.Random(9)
    pool = [f"w{i}" for i in range(5000)]
    original = [rng.choice(pool) for _ in range(200)]
    texts = [" ".join(rng.choice(pool) if rng.random() < 0.11 else w for w in original) for _ in range(150)]
    components, calls = near_copies.connected_components, []

    def recorded(nodes, links):
        found = components(nodes, links)
        calls.append((links.collect(), {r.id: r.label for r in found.collect()}))
        return found

    monkeypatch.setattr(near_copies, "connected_components", recorded)
    near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count()
    (_, labels), (links, _) = calls
    assert links and len(set(links)) == len(links)
    assert all(labels.get(end, end) == end for link in links for end in link)


def test_language_spans(spark):
    english, greek, german = "the cat and the dog sat there with them", "και το σκυλί είναι εδώ με την γάτα", "der hund und die katze sind nicht hier"
    labelled = spark.createDataFrame([(english, "en"), (greek, "el"), (german, "de"), (None, "en"), ("x", None)] * 3, "text string, lang string")
    model = fit_language_model(labelled)
    texts = [english, greek, german, None, "", "123 !?", f"{greek} {greek}. {english}", "ж"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "el", "de", "und", "und", "und", "el"]
    assert [s.lang for s in got[6].spans] == ["el", "en"] and 0.5 < got[6].score < 1
    assert got[7].lang_pred in ("de", "el", "en") and identify_languages(docs.limit(0), model).count() == 0


def test_shares_of_training_texts(spark):
    texts = spark.range(20_000_000).select(F.col("id").cast("string").alias("text"))
    # Two thousand of five billion: eight texts are expected here.
    assert 1 <= texts.where(in_share("text", 2000, 5_000_000_000)).count() <= 25
    few = texts.limit(10_000)
    assert few.where(in_share("text", 50, 20)).count() == 10_000
    assert 4700 < few.where(in_share("text", 10, 20)).count() < 5300
    assert few.where(in_share("text", 10, 0)).count() == 0


def test_quality_rules(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choice(["plain", "words", "in", "order", "here"]) for _ in range(rng.randint(5, 40))) + "." for _ in range(60)]
    rows = [(t, 1) for t in good] + [(t.replace(" ", "### "), 0) for t in good]
    ensemble = fit_rules(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(0, "plain words in order here in plain order."), (1, "plain### words### in### order### here### in### plain### order."), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: (r.predicted, r.score) for r in score_quality(docs, ensemble).collect()}
    assert got[0][0] == 1 and got[1][0] == 0 and all(0 <= s <= 1 for _, s in got.values())
    one_kind = fit_rules(spark.createDataFrame(rows[:3], "text string, label int"))
    assert score_quality(docs, one_kind).where("score > 0.5").count() == 4


def test_mix_fills_siblings_first(spark):
    # Tokens: a/x 10, a/y 1000, b/z 1000; one epoch; equal weights; a budget of 600.
    rows = [(i, "t " * 10, *leaf) for i, leaf in enumerate([("a", "x")] + [("a", "y")] * 100 + [("b", "z")] * 100)]
    docs = spark.createDataFrame([*rows, (900, None, "a", None), (901, "", None, "y")], "doc_id long, text string, d string, s string")
    levels = {"domain": F.col("d"), "source": F.col("s")}
    mixed = mix_sources(docs, levels, {"domain": {"a": 1.0, "b": 1.0}}, budget_share=600 / 2010, max_epochs=1)
    got = {(r.domain, r.source): r.n for r in mixed.groupBy("domain", "source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()}
    assert got[("a", "x")] == 10 and got[("a", "y")] == 290 and got[("b", "z")] == 300
    closed = mix_sources(docs, levels, {"domain": {"a": 0.0}}, max_epochs=2)
    assert closed.where("domain = 'a' and copies > 0").isEmpty() and closed.where("domain = 'b'").agg(F.min("copies")).first()[0] == 2
    assert mix_sources(docs.limit(0), levels, {}).count() == 0


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "Hello there\nSecond line"),
        (1, 1, "> hello  THERE\nI agree"),
        (1, 2, "> > Hello there\n> I agree\nMe too"),
        (1, 3, "> never written\nAlone"),
        (2, 0, None),
        (2, 1, "> Hello there\nOther talk"),
        (None, 5, "> Hello there"),
        (1, 1, "> hello  THERE\nI agree"),
    ]
    messages = spark.createDataFrame(rows, "conv long, turn long, text string")
    got = [(r.conv, r.turn, r.text, r.reply_to, r.root, r.depth) for r in reply_conversations(messages, "conv", "turn").collect()]
    assert got == [
        (None, 5, "", None, 5, 0),
        (1, 0, "Hello there\nSecond line", None, 0, 0),
        (1, 1, "I agree", 0, 0, 1),
        (1, 1, "I agree", 0, 0, 1),
        (1, 2, "Me too", 1, 0, 2),
        (1, 3, "Alone", None, 3, 0),
        (2, 0, None, None, 0, 0),
        (2, 1, "Other talk", None, 1, 0),
    ]


def test_quotes_link_however_their_lines_break(spark):
    # Messages made up for the test.
    long = "We could meet at the station on Friday, take the early train and be back before it gets dark."
    rows = [
        (0, "Any plans?"),
        (1, long + "\nBring a coat"),
        (2, "> We could meet at the station on\n> Friday, take the early train and\n> be back before it gets dark. Bring\n> a coat\nFine"),
        (3, "> take the early train and be back before it\nWhich one?"),
        (4, "> early train\nAt seven"),
        (5, "> > be back before it gets\n>\n> > dark.\n> Fine\nGood"),
        (6, "> early coat\nNo"),
    ]
    messages = spark.createDataFrame([(1, *row) for row in rows], "conv long, turn long, text string")
    got = {r.turn: r.reply_to for r in reply_conversations(messages, "conv", "turn").collect()}
    assert got == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: 2, 6: None}


def quoted_turn(turn, own, messages):
    """The turn that message ``turn`` answers, by looking at every earlier one."""
    earlier = sorted(t for t in own if t < turn)
    for level in sorted({level for level, _ in messages[turn] if level}):
        found = []
        for words in (w.split() for at, w in messages[turn] if at == level):
            whole = [t for t in earlier if words in [w.split() for w in own[t]]]
            size = min(8, len(words))
            pieces = [words[i : i + size] for i in range(len(words) - size + 1)]
            holds = lambda t, piece: any(w.split()[i : i + size] == piece for w in own[t] for i in range(len(w.split())))
            found += whole[:1] or [first for piece in pieces for first in [t for t in earlier if holds(t, piece)][:1]]
        if found:
            return max(found)
    return None


def test_replies_equal_a_search_through_all_earlier_messages(spark):
    # Messages made up for the test: whole, shortened and invented quotes at up to three levels.
    rng = random.Random(5)
    rows, want = [], {}
    for conv in range(12):
        messages, own = {}, {}
        for turn in range(12):
            passages = []
            for level in rng.sample([3, 2, 1], rng.randint(0, 3)) if turn else []:
                words = rng.choice(rng.choice(list(own.values()))).split()
                cut = rng.choice([0, 0, rng.randrange(len(words))])
                passages.append((level, " ".join(words[cut:]) if rng.random() < 0.9 else "nobody wrote this"))
            passages.append((0, " ".join(rng.choice("abcd") for _ in range(rng.choice([1, 3, 9, 20])))))
            messages[turn], own[turn] = passages, [passages[-1][1]]
            rows.append((conv, turn, "\n".join("> " * level + words for level, words in passages)))
            want[conv, turn] = quoted_turn(turn, own, messages)
    messages = spark.createDataFrame(rows, "conv long, turn long, text string")
    assert {(r.conv, r.turn): r.reply_to for r in reply_conversations(messages, "conv", "turn").collect()} == want
    assert len({v for v in want.values()}) > 5


def test_long_chains_of_replies_lead_to_their_start(spark):
    # Each message quotes the one before it; every fifth conversation is longer.
    rows = [(c, t, f"> say {t - 1}\nsay {t}" if t else "say 0") for c in range(10) for t in range(40 if c % 5 == 0 else 1 + c)]
    got = reply_conversations(spark.createDataFrame(rows, "conv long, turn long, text string"), "conv", "turn").collect()
    assert len(got) == len(rows) and all((r.root, r.depth) == (0, r.turn) for r in got)


def test_conversations_without_rows_or_with_clashing_names(spark):
    messages = spark.createDataFrame([(1, 0, "word " * 300_000, 9, "x"), (1, 1, "> " + "word " * 300_000, 9, "y")], "conv long, turn long, text string, depth int, _key string")
    got = reply_conversations(messages, "conv", "turn").collect()
    assert [(r.reply_to, r.depth, r._key) for r in got] == [(None, 0, "x"), (0, 1, "y")]
    assert reply_conversations(messages.limit(0), "conv", "turn").count() == 0


def test_text_scores(spark):
    rows = [(0, "The the cat", True), (1, "a cat", False), (2, None, True), (3, "", False), (4, "the the the new", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in score_texts(docs, F.col("learn")).collect()}
    # Training tokens: the 2, cat 1, end 2; so N = 5 and V = 3.
    log = lambda *counts: sum(np.log10((c + 1) / (5 + 3 + 1)) for c in counts)
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in range(5)] == [(4, 4, 5), (3, 2, 5), (1, 1, 5), (1, 1, 5), (5, 4, 5)]
    want = [log(2, 2, 1, 2), log(0, 1, 2), log(2), log(2), log(2, 2, 2, 0, 2)]
    assert [got[i].base_score for i in range(5)] == pytest.approx(want)
    assert all(got[i].score < 0 for i in range(5)) and score_texts(docs.limit(0), F.col("learn")).count() == 0


def test_text_scores_do_not_depend_on_other_texts(spark):
    rng = random.Random(7)
    pool = [f"{a}{b}" for a in "bdfgklm" for b in ("ar", "en", "il", "ost", "un")]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.choice([1, 3, 30, 80]))) for _ in range(40)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, texts[i % 4], False) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("learn")).collect()}
    assert [got[100 + i] for i in range(40)] == pytest.approx([got[i % 4] for i in range(40)], rel=1e-9)


def test_attention_model_learns_from_every_text(spark):
    name = share_rank_file(spark.range(0), None)
    coder = _subwords(SparkFiles.get(name))
    # One word per text, each with an id of its own.
    spelled = {i: coder.decode_single_token_bytes(i).decode("ascii", "replace") for i in range(coder.n_vocab)}
    words = {i: w[1:] for i, w in spelled.items() if re.fullmatch(" [a-z]+", w)}
    used = list(words)[:3000]
    assert len(used) == 3000
    docs = spark.createDataFrame([(words[i],) for i in used], "text string")
    likely = train_model(docs, len(used), name).experts.sum(axis=1)
    unseen = np.delete(likely, [*used, *coder.encode_ordinary("\n")])
    assert likely[used].min() > 5 * unseen.max()


def test_attention_model_reads_many_texts_once_and_few_again():
    stream, bounds = np.tile(np.arange(1, 6, dtype=np.int32), 20), np.array([0, 50, 100])

    def parts_read(parts: int) -> list[int | None]:
        read = []

        def add_up(model: AttentionModel, part: int | None) -> np.ndarray:
            read.append(part)
            return model.sums(stream, bounds, part is None)

        AttentionModel(8).train(add_up, parts)
        return read

    assert parts_read(PARTS) == [None, *range(PARTS)]
    assert parts_read(1) == [None, 0, 0, 0, 0, 0]


def test_words_encoded_together_keep_their_own_ids(spark):
    coder = _subwords(SparkFiles.get(share_rank_file(spark.range(0), None)))
    # White space other than the separators of words may stand anywhere in a word.
    words = ["don't", "\u00a0", "a\u00a0", "\u00a0b", "12,5", "!!", "\x1c", "\u65e5\u672c", "'s", "\u2003x\u2003"] * 2
    ids, starts, ends = word_ids([word.encode() for word in words], coder)
    assert [ids[a:b].tolist() for a, b in zip(starts, ends)] == [coder.encode_ordinary(" " + word) for word in words]
