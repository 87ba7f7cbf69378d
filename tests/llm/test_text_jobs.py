"""Corpus operators against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import SCHEMA, components, documents, frame, words
from txnvault.llm import forest
from txnvault.llm.components import connected_components
from txnvault.llm.host_quality import judge_documents
from txnvault.llm.language import known_languages, predict_languages, train_languages
from txnvault.llm.line_duplicates import repeated_lines, without_lines
from txnvault.llm.mixing import mix_documents, share_budget
from txnvault.llm.near_duplicates import near_duplicate_groups
from txnvault.llm.passage_duplicates import without_repeated_passages

ROWS = documents()


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (140, 100), (500, 499)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = components(sorted({n for link in links for n in link}), links)
    assert found == expected


def test_near_duplicates_equal_brute_force(spark):
    def shingles(text):
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in ROWS}
    similar = lambda a, b: a and b and 100 * len(a & b) >= 75 * len(a | b)
    expected = components(list(sets), [(a, b) for a, b in combinations(sets, 2) if similar(sets[a], sets[b])])
    found = by_id(near_duplicate_groups(frame(spark, ROWS)))
    assert len(set(expected.values())) < len(ROWS) - 30
    for doc_id, group in expected.items():
        assert tuple(found[doc_id])[1:] == (len(sets[doc_id]), group, group == doc_id)


def test_repeated_passages_equal_brute_force(spark):
    first, removed = {}, 0
    found = by_id(without_repeated_passages(frame(spark, ROWS)))
    assert len(found) == len(ROWS)
    for doc_id, text, *_ in ROWS:
        w = words(text)
        keep = [True] * len(w)
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), doc_id) < doc_id:
                keep[i : i + 50] = [False] * 50
        left = " ".join(x for x, k in zip(w, keep) if k)
        removed += keep.count(False)
        assert tuple(found[doc_id]) == (doc_id, len(w), keep.count(False), left)
    assert removed > 1000


def test_passages_of_rows_that_share_an_id(spark):
    passage, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    texts = [(1, passage), (2, f"{other} {passage} end"), (2, "short"), (2, None), (3, f"new {other}"), (None, f"{passage} kept"), (None, "kept too")]
    found = without_repeated_passages(frame(spark, [(i, text, None, None) for i, text in texts])).collect()
    expected = [(1, 0, passage), (2, 60, f"{other} end"), (2, 0, "short"), (2, 0, ""), (3, 60, "new"), (None, 60, "kept"), (None, 0, "kept too")]
    assert sorted(((r.doc_id, r.n_removed, r.text) for r in found), key=str) == sorted(expected, key=str)


def test_repeated_lines_equal_brute_force(spark):
    lines = [(doc_id, n, line) for doc_id, text, *_ in ROWS for n, line in enumerate((text or "").split("\n")) if words(line)]
    first = {}
    for doc_id, n, line in lines:
        first.setdefault(line, (doc_id, n))
    sets = {line: {line.encode()[i : i + 8] for i in range(len(line.encode()) - 7)} for line in first}
    similar = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    links = [(first[a], first[b]) for a, b in combinations(first, 2) if similar(sets[a], sets[b])]
    kept = components(list(first.values()), links)
    expected = {}
    for doc_id, n, line in lines:
        expected.setdefault(doc_id, [0, []])[0] += 1
        if (doc_id, n) != kept[first[line]]:
            expected[doc_id][1].append(n)
    docs = frame(spark, ROWS)
    repeats = repeated_lines(docs)
    assert {r.doc_id: [r.n_lines, r.repeats] for r in repeats.collect()} == expected
    left = without_lines(docs, repeats)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.select("doc_id", "text").collect()}
    for doc_id, text, *_ in ROWS:
        n_lines, gone = expected.get(doc_id, (0, []))
        if gone and len(gone) == n_lines:
            assert doc_id not in texts
        elif gone:
            assert texts[doc_id] == "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        else:
            assert texts[doc_id] == text


def test_large_groups_of_similar_lines_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"word{i}" for i in range(40)]
    # Made-up variants of one line: most pairs overlap by a little less than the limit.
    variants = [" ".join(w if rng.random() > 0.05 else f"other{rng.randrange(10**6)}" for w in base) for _ in range(60)]
    docs = frame(spark, [(i, text, None, None) for i, text in enumerate(variants)])
    sets = [{text[i : i + 8] for i in range(len(text) - 7)} for text in variants]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = components(range(len(sets)), links)
    assert 1 < len(set(first.values())) < len(sets)
    compared = []
    monkeypatch.setattr(forest, "LARGE", 2)
    monkeypatch.setattr(forest, "BLOCK", 5)
    monkeypatch.setattr(forest, "_linked_blocks", lambda *args, make=forest._linked_blocks: compared.append(args) or make(*args))
    assert {r.doc_id: r.repeats for r in repeated_lines(docs).collect()} == {i: [0] if x != i else [] for i, x in first.items()}
    assert compared


def test_quality_counts_equal_brute_force(spark):
    found = by_id(judge_documents(frame(spark, ROWS)))
    failed = Counter()
    for doc_id, text, source, _ in ROWS:
        text, w = text or "", words(text)
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        bad = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        expected = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), bad)
        assert tuple(found[doc_id])[1:7] == expected
        assert not (bad and found[doc_id].kept)
        failed[source] += bad


def test_a_bad_host_takes_its_documents_but_one_failure_does_not(spark):
    good = "this text is long enough and says something new with every single word"
    # Made-up hosts: nearly all of "junk" fails, a tenth of "fine" does, and "tiny" has one failure in two.
    rows = [(i, "bad" if i % 10 else good, "junk", None) for i in range(200)]
    rows += [(1000 + i, good if i % 10 else "bad", "fine", None) for i in range(200)]
    rows += [(2000 + 200 * h + i, good, f"host{h}", None) for h in range(8) for i in range(20)]
    rows += [(9000, good, "tiny", None), (9001, "bad", "tiny", None), (9002, good, None, None)]
    found = by_id(judge_documents(frame(spark, rows)))
    assert not any(found[i].kept for i in range(200))
    assert found[1001].kept and found[9000].kept and found[9002].kept and not found[9001].kept


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), "abcdef"[i * i % 6] if i % 7 else None, None) for i in range(3000)]
    sizes, mix = mix_documents(frame(spark, rows))
    sizes = by_id(sizes)
    taken = Counter()
    positions = sorted((r.position, r["size"], r.doc_id) for r in mix.collect())
    end = 0
    for position, size, doc_id in positions:
        assert position == end  # no gap and no overlap in the training order
        end += size
        taken[doc_id] += size
    source = {r[0]: r[2] for r in rows}
    for s in set(source.values()):
        got = sum(n for d, n in taken.items() if source[d] == s)
        target = next(r.target for d, r in sizes.items() if source[d] == s)
        assert abs(got - target) <= 80
    assert all(taken[d] <= 2 * r["size"] for d, r in sizes.items())
    again = mix_documents(frame(spark, rows[::-1]).repartition(5))[1]
    assert sorted((r.position, r["size"], r.doc_id) for r in again.collect()) == positions


def test_budget_is_shared_again_beyond_full_sources(spark):
    def targets(sizes, weights, budget):
        rows = spark.createDataFrame([*enumerate(zip(sizes, weights))], "i int, s struct<source_size: long, weight: double>")
        return [r.target for r in share_budget(rows.select("i", "s.*"), budget, 2).orderBy("i").collect()]

    assert targets([10, 100, 100], [5.0, 2.0, 1.0], 150) == pytest.approx([20, 130 * 2 / 3, 130 / 3])
    assert targets([10, 0, 5], [1.0, 1.0, 1.0], 100) == [20, 0, 10]
    assert targets([], [], 0) == []
    # Sizes from one to a million words, so that sources fill up one after the other.
    sizes, weights = [4**i for i in range(11)], [5.0, 2.0, 1.0] * 3 + [5.0, 2.0]
    found = targets(sizes, weights, 400_000)
    assert sum(found) == pytest.approx(400_000)
    level = max(t / w for t, w in zip(found, weights))
    assert found == pytest.approx([min(2 * s, w * level) for s, w in zip(sizes, weights)])


def test_mix_with_a_source_for_every_few_documents(spark):
    rows = [(i, "word " * (1 + i % 7), None if i < 3 else f"host{i // 3:04}", None) for i in range(3000)]
    sizes, mix = mix_documents(frame(spark, rows))
    found = by_id(sizes)
    per_source = {}
    for i, _, source, _ in rows:
        per_source[source] = per_source.get(source, 0) + 1 + i % 7
    order = sorted(per_source, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    assert {i: found[i].source_size for i, *_ in rows} == {i: per_source[s] for i, _, s, _ in rows}
    target = {s: found[i].target for i, _, s, _ in rows}
    level = max(target[s] / weight[s] for s in order)
    assert target == pytest.approx({s: min(2 * per_source[s], weight[s] * level) for s in order})
    total = sum(per_source.values())
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert 1.5 * total - 7 <= sum(r["size"] for r in mix.collect()) <= 1.5 * total


def test_languages_are_told_apart(spark):
    # Made-up training texts in three languages.
    samples = {
        "en": "the quick brown fox jumps over the lazy dog while the children were watching with their mother",
        "de": "der schnelle braune Fuchs springt über den faulen Hund und die Kinder sehen mit ihrer Mutter zu",
        "fr": "le rapide renard brun saute par dessus le chien paresseux pendant que les enfants regardent avec leur mère",
    }
    rows = [(i * 10 + k, " ".join(text.split()[k:]), None, lang) for i, (lang, text) in enumerate(samples.items()) for k in range(8)]
    model = train_languages(frame(spark, rows + [(900, None, None, "en"), (901, "text", None, None)]))
    asked = [(1, "the dog and the fox with the children", "en"), (2, "die Kinder und der Hund", "de"), (3, "les enfants avec le chien", "fr")]
    asked += [(4, None, "und"), (5, "", "und"), (6, "12 + 34 = 46 ½", "und"), (7, "der Hund " * 50_000, "de")]
    found = by_id(predict_languages(frame(spark, [(i, t, None, None) for i, t, _ in asked]), model))
    assert {i: found[i].lang_pred for i, *_ in asked} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.score <= 1 for r in found.values()) and found[4].score == 0
    nothing = train_languages(frame(spark, []))
    assert [r.lang_pred for r in predict_languages(frame(spark, rows[:2]), nothing).collect()] == ["und", "und"]


def test_texts_in_other_languages_go(spark):
    # Made-up texts: sentences of random words of each labelled language.
    words_of = {
        "en": "the people of this house were born free and they have a right to live with their children in the old town near a river",
        "es": "las personas de esta casa nacen libres y tienen derecho a vivir con sus hijos en el viejo pueblo cerca del gran río",
    }
    rng = random.Random(3)
    sentence = lambda lang, n: " ".join(rng.choices(words_of[lang].split(), k=n))
    rows = [(i, sentence(lang, rng.randint(20, 60)), None, lang) for i, lang in enumerate(["en", "es"] * 300)]
    foreign = [
        "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto",
        "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw są oni obdarzeni rozumem i sumieniem",
        "все люди рождаются свободными и равными в своем достоинстве и правах они наделены разумом и совестью",
    ]
    clean = [(1_000, "the river", None, None), (1_001, sentence("es", 30) + " 0f3a9c77de21" * 9, None, None)]
    asked = clean + [(2_000 + i, text, None, None) for i, text in enumerate(foreign)] + [(3_000, "12 + 34", None, None)]
    assert set(by_id(known_languages(frame(spark, rows + asked)))) == {r[0] for r in rows + clean}
    unlabelled = [(i, text, source, None) for i, text, source, _ in rows[:20] + asked]
    assert set(by_id(known_languages(frame(spark, unlabelled)))) == {r[0] for r in unlabelled} - {3_000}


@pytest.mark.parametrize(
    "operator",
    [near_duplicate_groups, without_repeated_passages, repeated_lines, judge_documents, lambda d: mix_documents(d)[0], lambda d: mix_documents(d)[1]],
)
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_are_of_utf8_text(spark):
    row = without_repeated_passages(frame(spark, [(1, "é\u00a0ß  日本", None, None)])).selectExpr("sha2(cast(text AS binary), 256) AS x").first()
    assert row.x == hashlib.sha256("é\u00a0ß 日本".encode()).hexdigest()
