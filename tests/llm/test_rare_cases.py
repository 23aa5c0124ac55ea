"""Cases that are rare in small tables: weak links, equal hashes, few labelled rows, and columns with the operators' own names."""

import collections
import random

import pytest

from breachlens.llm import decontaminate, language, near_dedup, passages, quality, secrets


def test_lower_thresholds_lose_no_pair(spark):
    rng = random.Random(4)
    rows = []
    for pair in range(60):
        words = [f"w{pair}_{i}" for i in range(100)]
        other = [w if i < 72 else f"x{pair}_{i}" for i, w in enumerate(words)]
        for i, text in enumerate((words, other)):
            rows.append((2 * pair + i, " ".join(rng.sample(text, 100))))
    got = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=55)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 for i in range(120)}
    assert near_dedup.least_matches(80) == 36 and near_dedup.least_matches(100) == 64
    with pytest.raises(ValueError):
        near_dedup.least_matches(10)


@pytest.mark.parametrize("places", [2 ** 60, 2 ** 26, 16])
def test_repeated_words_with_equal_hashes(spark, monkeypatch, places):
    # With 60 bits for places, four are left for hashes; with 16 places, most texts have more words.
    monkeypatch.setattr(quality, "PLACES", places)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdef", k=n)) for n in (0, 1, 2, 3, 4, 15, 40, 300)] + ["a b c d e f a b c", "x " * 70, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.base_counts(table).collect():
        words = (r.text or "").split()
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        assert r.n_repeat_words == len({j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)})


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 10)
    rows = [(i, f"common words number {i}", "aa") for i in range(2000)] + [(5000 + i, f"seltene Worte {i}", "bb") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.train(table)
    assert known["aa"].count(b"common") == 10 and known["bb"].count(b"seltene") == 3
    assert {word for word, _ in quality.language_references(table)[1]} >= {"common", "seltene"}


def test_quality_references_count_every_labelled_row(spark):
    rows = [(i, "abcd 1234" if i % 2 else "efgh ijkl", "aa") for i in range(3000)] + [(3000, "9" * 12_000, "aa"), (3001, "77", None)]
    shares, common = quality.language_references(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert shares == [[0.5, 0.0, 0.0, 0.0, 0.5]]
    assert dict(common) == {"9" * 12_000: [1 / 6001], **{w: [1500 / 6001] for w in ("abcd", "1234", "efgh", "ijkl")}}


def test_small_shards_find_the_same_passages(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words[i:i + 30])) for i in range(20)], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("a", " ".join(words[10:25])), ("b", " ".join(words[30:50]))], "item_id string, text string")
    phrases = decontaminate.Phrases([(r.item_id, r.text.encode()) for r in items.collect()], decontaminate.WINDOW)
    phrases.rank({})
    whole = decontaminate._matches(phrases, [decontaminate.tokens(r.text.encode()) for r in docs.collect()], 0)[0]
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 200)
    found = decontaminate.find_passages(docs, items, slack=0).orderBy("doc_id").collect()
    assert [[m.asDict() for m in r.matches] for r in found] == whole and any(whole)


def test_rare_secrets_are_learned(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_ROWS", 20)
    rows = [(i, f"an_ordinary_long_identifier_{i}") for i in range(2000)]
    rows.append((3000, "password = 'kX9vQ2mZ7rT4wLp8Nc3b'"))  # made up for the test
    assert secrets.train(spark.createDataFrame(rows, "doc_id long, text string")) is not None
    assert secrets.train(spark.createDataFrame(rows[:50], "doc_id long, text string")) is None


def test_columns_of_any_name_are_passed_on(spark):
    names = ["_text", "_key", "places", "row", "window", "_pick"]
    shared = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(i, f"own{i} {shared}", *[f"{n}{i}" for n in names]) for i in range(3)],
                                  "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for out in (passages.remove_passages(table), language.predict(table, {"aa": b"words of one", "bb": b"and another"})):
        got = out.orderBy("doc_id").collect()
        assert [[r[n] for n in names] for r in got] == [[f"{n}{i}" for n in names] for i in range(3)]
    assert [r.kept_text for r in passages.remove_passages(table).orderBy("doc_id").collect()] == ["own0", "own1", "own2"]
