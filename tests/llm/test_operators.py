"""The corpus operators against plain versions of what they compute, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import pytest

from breachlens.llm import (decontaminate, language, lines, mixing, near_dedup, ngrams, passages, quality, secrets,
                            warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _texts():
    """Made-up texts: plain ones, near and exact copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=15)) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    for i in range(12):
        words = texts[i % 4].split(" ")
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts += [f"{a}\n{shared}\n{b}" for a, b in zip(texts[5:12], texts[12:19])]
    return [*texts, None, "", " \n\t ", "one", "One", "two words", "Ärger über alles", "x " * 500, "a\x1cb a\x1cb", texts[0]]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    return [(i, t, None if i % 9 == 0 else "ab"[i % 2], None if i % 7 == 0 else f"s{i % 3}", "clash")
            for i, t in enumerate(texts)] + [(0, texts[0], None, None, "clash"), (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        if i is not None:
            sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                n = len(sets[a] & sets[b])
                if n and 100 * n >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = _by_id(near_dedup.group_near_duplicates(docs, width=2))
    assert {i: (r.component_id, r.n_shingles) for i, r in got.items() if i is not None} == \
        {i: (least[i], len(s)) for i, s in sets.items()}
    assert near_dedup.group_near_duplicates(empty).count() == 0


def test_blocks_keep_every_pair_together(docs, monkeypatch):
    whole = near_dedup.group_near_duplicates(docs, width=2).collect()
    monkeypatch.setattr(near_dedup, "POSTING_BLOCK", 2)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 300)
    assert sorted(map(str, near_dedup.group_near_duplicates(docs, width=2).collect())) == sorted(map(str, whole))


def test_repeated_passages_match_all_windows(docs, rows, empty):
    words = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    seen = collections.Counter(tuple(w[k:k + 35]) for _, w in words for k in range(len(w) - 34))
    got = _by_id(passages.remove_passages(docs))
    for i, w in words:
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert passages.remove_passages(empty).count() == 0


def test_passages_are_extended_until_none_repeats(spark, empty):
    shared = [f"w{i}" for i in range(30)]
    texts = {1: ["a", *shared, "b"], 2: ["c", "d", *shared], 3: [*shared[:9], "e"], 4: ["f"] * 3}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    got = collections.Counter()
    for r in passages.longer_passages(table, 4).collect():
        got[r.width] += len(r.places)
    for width in (4, 8, 16, 32):
        seen = collections.Counter(tuple(w[k:k + width]) for w in texts.values() for k in range(len(w) - width + 1))
        assert got[width] == sum(n for n in seen.values() if n > 1)
    assert passages.longer_passages(empty).count() == 0


def test_line_groups_keep_the_first(spark, empty):
    shared = "\n".join(f"shared line {i} with words" for i in range(12))
    rows = [(i, "\n".join(f"own {i} {k}" for k in range(i)) + "\n" + shared + f"\nend {i}") for i in range(1, 6)]
    out = _by_id(lines.remove_repeated_lines(spark.createDataFrame([*rows, (6, None), (None, shared)], "doc_id long, text string")))
    assert out[1].text == rows[0][1] and out[6].text is None and out[None].text == shared
    for i, text in rows[1:]:
        left = out[i].text.split("\n")
        assert out[i].n_removed_lines == 12 and len(left) + out[i].n_removed_lines == out[i].n_lines
        assert [x for x in text.split("\n") if x in left] == left and f"own {i} 0" in left
    assert lines.remove_repeated_lines(empty).count() == 0


def test_short_line_groups_go_whole(spark):
    rng = random.Random(8)
    pool = [[f"group {g} line {k}" for k in range(2 + g % 3)] for g in range(30)]
    pool[3].insert(1, " ")
    texts = [[f"own {i} start"] + [x for g in rng.sample(pool, 4) for x in [*g, f"own {i} {g[0]}"]] for i in range(40)]
    texts += [["same"] * 5, ["a", "b"] * 3, ["own 0 start"], ["own 1 start", "", "alone"]]
    got = _by_id(lines.remove_repeated_lines(spark.createDataFrame(
        [(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)))
    seen = set()
    for i, text in enumerate(texts[:40]):
        left, at = [], 0
        while at < len(text):
            group = next((g for g in pool if text[at:at + len(g)] == g), [text[at]])
            if len(group) == 1 or tuple(group) not in seen:
                left += group
            seen.add(tuple(group))
            at += len(group)
        assert got[i].text.split("\n") == left
    assert [got[i].text for i in range(40, 44)] == ["same\nsame", "a\nb", "own 0 start", "own 1 start\n\nalone"]


def test_benchmark_passages_match_every_window(spark, docs, rows, empty):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = _texts()
    items = [(1, " ".join(texts[3].split()[4:30])), (2, "TWO, words"), (3, None), (4, ""), (5, "never seen anywhere"),
             (2, "two words")]
    got = _by_id(decontaminate.contamination(decontaminate.find_passages(
        docs, spark.createDataFrame(items, "item_id long, text string"))))
    for i, text, *_ in rows:
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for item, other in items:
            b = word.findall((other or "").lower())
            for k in range(max(1, len(b) - 12) if b else 0):
                window = b[k:k + 13]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))
    assert decontaminate.find_passages(empty, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_edited_passages_are_found_in_any_partitioning(spark):
    words = [f"b{i}" for i in range(20)]
    texts = ["nothing of the benchmark", " ".join([*words[:10], "replaced", *words[11:]]), "between the two", " ".join(words[9:]),
             " ".join(words[:9] * 3), "b10 alone"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    item = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    for n in (1, 2, 6):
        got = _by_id(decontaminate.find_passages(table.coalesce(1) if n == 1 else table.repartition(n), item))
        assert {i: r.near_items for i, r in got.items()} == {0: [], 1: ["7"], 2: [], 3: ["7"], 4: [], 5: []}
        assert not any(r.matches for r in got.values())


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, " ".join(["word"] * (1 + i % 40)), "big" if i % 3 else ("small" if i % 2 else None)) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(table.repartition(5)).collect()))
    taken = collections.Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    targets = {r.source: r.target for r in got}
    assert math.isclose(sum(targets.values()), sum(r.size for r in got))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 40
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(empty).count() == 0


def test_secret_spans_match_patterns(spark, empty):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789") for _ in range(n))
    # Made-up credentials.
    rows = [(i, f"é words before_the_value password = '{key(24)}' and ordinary_identifier_number_{i}") for i in range(60)]
    rows += [(100, "secret=token = abcdefgh"), (101, "API_KEY:\"abc\""), (102, "AKIA" + "Z" * 16 + " " + "0a" * 12), (103, None),
             (104, f"loose {key(40)} string"), (105, "an_ordinary_long_identifier_name")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = _by_id(secrets.scan(table, secrets.train(table.where("doc_id < 100"))))
    for i, text in rows:
        base = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(secrets.PATTERNS.items())
                for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert [(s.start, s.order, s.kind, s.end) for s in got[i].base] == sorted(base)
    assert [s.kind for s in got[104].found] == ["random"] and not got[105].found and not got[100].found
    assert secrets.scan(empty).count() == 0


def test_scores_match_a_plain_model(docs, rows, empty):
    texts = [(t or "").encode().lower().split() + [b"\n"] for _, t, *_ in rows]
    ones = collections.Counter(w for t in texts for w in t)
    total, distinct = sum(ones.values()), len(ones)
    model = ngrams.train(docs)
    assert (model.total, model.distinct) == (total, distinct)
    got = _by_id(ngrams.score(docs, model))
    twos = collections.Counter(p for t in texts for p in zip(t, t[1:]))
    threes = collections.Counter(p for t in texts for p in zip(t, t[1:], t[2:]))
    given = collections.Counter()
    for several, fewer in ((twos, {(w,): n for w, n in ones.items()}), (threes, twos)):
        for words, n in several.items():
            given[words[:-1]] += (n - ngrams.DISCOUNT) / fewer[words[:-1]]
    for (i, *_), t in zip(rows, texts):
        single = [(ones[w] + 1) / (total + distinct + 1) for w in t]
        full = [single[0]] + [(twos[p] - ngrams.DISCOUNT) / ones[p[0]] + (1 - given[p[:1]]) * s
                              for p, s in zip(zip(t, t[1:]), single[1:])]
        full[2:] = [(threes[p] - ngrams.DISCOUNT) / twos[p[:2]] + (1 - given[p[:2]]) * s
                    for p, s in zip(zip(t, t[1:], t[2:]), full[2:])]
        assert (got[i].n_tokens, got[i].n_known) == (len(t), len(t))
        assert math.isclose(got[i].base_score, sum(map(math.log10, single)), abs_tol=1e-6)
        assert abs(got[i].score - sum(map(math.log10, full))) < 0.05 * len(t)
    nothing = ngrams.train(empty)
    assert ngrams.score(docs, nothing).where("n_known > 0").count() == 0


def test_monotone_codes_round_trip():
    import numpy as np

    values = np.cumsum(np.random.default_rng(1).integers(0, 3000, 5000) * (np.arange(5000) % 7 == 0))
    at = np.random.default_rng(2).integers(0, 5000, 900)
    assert (ngrams.decode(ngrams.encode(values), at.copy()) == values[at]).all()


def test_languages_on_held_out_rows(spark, docs, empty):
    rng = random.Random(3)
    words = {"aa": ["tolo", "mira", "vento", "casal", "porta"], "bb": ["schrank", "wuchs", "pflicht", "zwolf", "knecht"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(4, 60))), lang) for i in range(200) for lang in ["aa", "bb"][i % 2:i % 2 + 1]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict(table.where("doc_id >= 100"), language.train(table.where("doc_id < 100"))).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got) and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.predict(odd, language.train(table)).collect()} == {"und"}
    assert language.predict(docs, language.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/1\n", long), (2, "http://a/2", long), (3, None, long), (4, "u", None), (5, "u", ""), (6, "u", "short"),
            (7, "u", "short"), (None, "u", long)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.resolved(warc.read_archives(spark, path)).collect()}
    for page, _, html in rows:
        body = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {1: 3, 2: 3}


def test_quality_counts_match_plain_ones(docs, rows, empty):
    got = _by_id(quality.judged(docs))
    for i, text, *_ in rows:
        w, at = WORD.findall(text or ""), collections.defaultdict(list)
        for k in range(len(w) - 2):
            at[tuple(w[k:k + 3])].append(k)
        inside = {j for places in at.values() if len(places) > 1 for k in places for j in (k, k + 1, k + 2)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == \
            (len(w), sum(map(len, w)), len(full) - len(set(full)), len(inside))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(inside) > len(w)) and not (got[i].kept and got[i].base_failed)
    assert quality.judged(empty).count() == 0
