"""Spelling variants, whitening and source mixes against plain calculations.
All rows are made up."""

import random

import numpy as np
import pytest

from tillroll.llm import curriculum, spelling, whitening


def one_edit(a: str, b: str) -> bool:
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[same + 1:] == b[same + 1:] or a[same:] == b[same + 1:] or a[same + 1:] == b[same:])


@pytest.fixture(scope="module")
def vocabulary():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(900)} | {"x" * 5000, "x" * 5001, "x" * 4999 + "y"}
    return {word: draw.choice([1, 2, 3, 3, 4, 8, 9, 40]) for word in sorted(words)}


@pytest.mark.parametrize("group_words", [20_000, 5])
def test_all_pairs_within_one_edit_are_found_once(spark, vocabulary, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = [(r.word, r.near, r.near_n) for r in spelling.near_words(words).collect()]
    assert sorted(found) == sorted((a, b, n) for a in vocabulary for b, n in vocabulary.items() if one_edit(a, b))


def test_forms_lead_to_the_most_frequent_spelling(spark, vocabulary):
    rows = [(w,) for w, n in vocabulary.items() for _ in range(n)] + [(None,)]
    found = {r.word: r for r in spelling.spelling_variants(
        spark.createDataFrame(rows, "word string").repartition(3), min_letters=3).collect()}
    kept = {w: n for w, n in vocabulary.items() if len(w) >= 3 and n >= 3}
    forms = {}
    for word, n in kept.items():
        near = sorted((b for b in kept if one_edit(word, b)), key=lambda b: (-kept[b], b))
        forms[word] = near[0] if near and kept[near[0]] >= 2 * n else None
        assert (found[word].n, found[word].n_near) == (n, len(near))
        assert (found[word].form, found[word].form_n) == (forms[word], kept.get(forms[word]))
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert len(found) == len(kept)


def test_words_are_latin_runs_in_lower_case(spark):
    docs = spark.createDataFrame([(1, "It's ÉCOLE/école—Straße2go 日本", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [r.word for r in spelling.word_occurrences(docs).collect()] == ["it", "s", "École", "école",
                                                                           "straße", "go"]
    empty = spelling.spelling_variants(spelling.word_occurrences(docs.limit(0)))
    assert empty.collect() == []


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e4
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.append(base, base[:50], axis=0))]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"),
           (903, [float("-inf")] * 6, "x"), (904, [], "x"), (905, [1.0], "x")]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>, x string").repartition(3), components=4).collect()}
    x = np.floor(64 * base).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values = np.linalg.eigvalsh(np.cov((x - total / n).T, bias=True))[::-1]
    white = np.array([found[i].whitened for i in range(n)])
    assert len(found) == 350 and found[0].n == 300 and found[0].identity_error < 1e-9
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    assert np.allclose(found[0].explained, values[:4] / values.sum(), rtol=1e-9)
    assert [found[i].deviation for i in range(n)] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert found[300].whitened == found[0].whitened


def test_covariance_is_exact_for_large_entries():
    x = np.array([[2 ** 40, 1], [2 ** 40 + 3, 2], [0, 7]])
    mean = x.sum(axis=0) // 3
    found = whitening.covariance(3, whitening.sums_of_squares(x, mean), 2)
    assert np.allclose(found, np.cov(x.astype(float).T, bias=True), rtol=1e-12)


def test_whitening_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0])]
    assert [r.whitened for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()] == [[], []]
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


FADING, STEADY, RISING = ((0, 6), (1, 4)), ((0, 2), (1, 2)), ((0, 0), (0.5, 1), (1, 2))


def test_mix_reaches_its_targets_in_time(spark):
    sizes = {"a": 400, "b": 4000, "c": 1000, None: 30, "e": 0}
    rows = [(i, "w " * (k % 9), source, 1) for i, (source, k) in enumerate(
        (s, k) for s, total in sizes.items() for k in range(total // 4))]
    docs = spark.createDataFrame(rows + [(10 ** 6, None, "e", 1)], "doc_id long, text string, source string, words int").repartition(5)
    schedules = (FADING, STEADY, RISING)
    plan = curriculum.plan_mix(docs, schedules)
    targets = {r.source: (r.source_size, r.target, r.schedule) for r in plan.collect()}
    weights = {s: (5, 2, 1)[t[2]] for s, t in targets.items()}
    total = sum(t[0] for t in targets.values())
    assert [targets[s][2] for s in ("a", "b", "c", "e", None)] == [0, 1, 2, 0, 1]
    assert sum(t[1] for t in targets.values()) == pytest.approx(total)
    level = max(t[1] / weights[s] for s, t in targets.items())
    assert all(t[1] == pytest.approx(min(3 * t[0], level * weights[s])) for s, t in targets.items())

    order = sorted(curriculum.training_order(plan, schedules).collect(), key=lambda r: r.position)
    assert [r.position for r in order] == [sum(r.words for r in order[:i]) for i in range(len(order))]
    assert [r.time for r in order] == sorted(r.time for r in order)
    for source, (_, target, schedule) in targets.items():
        mine = [r for r in order if r.source == source]
        assert sum(r.words for r in mine) == round(target)
        points = np.linspace(0, 1, 2001)
        weight = np.interp(points, *zip(*schedules[schedule]))
        for end in (0.25, 0.5, 0.75):
            wanted = target * weight[points <= end].sum() / weight.sum()
            assert abs(sum(r.words for r in mine if r.time < end) - wanted) < 9 + target / 500
    again = curriculum.training_order(curriculum.plan_mix(docs.repartition(2), schedules), schedules)
    assert sorted(again.collect(), key=lambda r: r.position) == order


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    plan = curriculum.plan_mix(docs, (STEADY,))
    assert plan.collect() == [] and curriculum.training_order(plan, (STEADY,)).collect() == []
