"""Operators on texts against plain versions.  All rows are made up."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, near_duplicates, page_text, quality, url_rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed, size=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n", "one", "one two three", "é" * 5, "# $ %", "a b " * 400]


def test_phrases_are_found_across_any_case_and_punctuation(spark):
    item = words(20, 1)
    docs = documents(spark, ODD + [words(30, 2) + " " + item.upper().replace(" ", ", ") + " end", words(50, 3), item[:40]])
    items = spark.createDataFrame([("x", item), ("short", "Three"), ("none", None), ("blank", "!")], "item_id string, text string")
    index = decontamination.build_index(docs)
    found = {(r.doc_id, r.item_id, r.start, r.end) for r in decontamination.search(index, items).collect()}
    assert found == {(8, "x", 30, 50), (4, "short", 2, 3)}
    in_blocks = decontamination.search(index, items, max_phrases=1)
    assert {tuple(r) for r in in_blocks.collect()} == found
    verdict = {r.doc_id: r for r in decontamination.contamination(index, in_blocks).collect()}
    assert len(verdict) == 11 and verdict[8].n_hit == 20 and verdict[8].contaminated and not verdict[0].contaminated
    assert {r.doc_id for r in decontamination.decontaminate(docs, items).collect()} == set(range(11)) - {4, 8}


def test_near_matches_ignore_order(spark):
    docs = documents(spark, ["x beta y alpha z", "alpha x x x x beta", "beta", "alpha beta"])
    items = spark.createDataFrame([("i", "alpha beta")], "item_id string, text string")
    found = decontamination.search(decontamination.build_index(docs), items, span=3)
    assert {r.doc_id for r in found.collect()} == {0, 3}


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    index = decontamination.build_index(documents(spark, ODD))
    assert decontamination.search(index, none).count() == 0
    assert decontamination.contamination(index, decontamination.search(index, none)).count() == len(ODD)
    assert quality.quality_report(documents(spark, [])).count() == 0
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_text_statistics(spark):
    texts = ODD + ["a b c a b c x\na b\na b\n\n", words(60, 5)]
    got = {r.doc_id: r for r in quality.text_statistics(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(found, found[1:], found[2:]))
        seen = collections.Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(found), sum(map(len, found)), len(repeated), len(lines) - len(set(lines)))


def test_lines_of_a_whole_source_go_but_once(spark):
    banner, copied = words(40, 1), words(80, 2)
    texts = [banner + "\n" + words(60, i + 10) for i in range(30)] + [words(70, i + 90) for i in range(30)]
    texts += [banner + "\n" + words(12, 7)] + [copied] * 40
    docs = documents(spark, texts)
    kept = {r.doc_id: r.text for r in quality.apply_quality_rules(docs).collect()}
    assert set(range(100)) - set(kept) == {60}          # next to nothing but the banner
    assert kept[0] == texts[0] and kept[1] == texts[1].split("\n")[1]
    assert all(kept[i] == copied for i in range(61, 101))  # copies of one text are no boilerplate


def test_texts_too_short_without_repeated_lines_go(spark):
    banner = words(20, 1)
    texts = [banner + "\n" + words(60, i + 10) for i in range(30)] + [banner + "\n" + words(n, n) for n in (49, 50)]
    docs = documents(spark, texts)
    report = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert [i for i, r in report.items() if not r.kept] == [30]
    assert report[30].removed_words == 20 and not report[30].base_failed and report[0].removed_words == 0


def test_repeated_lines_go_from_small_and_large_sources(spark):
    def source(name, size, holders):
        return [(f"{name} line\n" if i < holders else "") + f"{name} text {'x' * i}" for i in range(size)]
    docs = documents(spark, source("large", 600, 25), "large").union(
        documents(spark, source("small", 100, 12), "small")).union(documents(spark, source("tiny", 10, 4), "tiny"))
    lines = quality.boilerplate_lines(docs).join(docs.select(
        "source", quality.line_key(docs["source"], F.concat("source", F.lit(" line"))).alias("line")).distinct(), "line")
    assert {r.source for r in lines.collect()} == {"large", "small"}


def test_languages_of_held_out_documents(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sten", "gra", "olf", "ung"], "cc": ["eau", "ille", "oir", "ka"]}
    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(80))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate([None, "", "12 34 !", text("bb") * 300])],
                                "doc_id long, text string, lang string")
    found = {r.doc_id: r.f for r in docs.union(odd).select("doc_id", language.predict(docs, filters).alias("f")).collect()}
    held_out = [r for r in rows if r[0] % 2]
    assert sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.97 * len(held_out)
    assert [found[1000 + i].lang_pred for i in range(4)] == ["und", "und", "und", "bb"]
    assert all(0 <= f.score <= 1 for f in found.values())


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(["plain words", "日本語", "12 !", "", None])],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.keep_language(docs, language.fit(docs)).collect()} == {0, 1}


def test_language_holds_the_ngrams_of_few_texts_at_once(monkeypatch):
    held, hashes = [], language.ngram_hashes
    monkeypatch.setattr(language, "ngram_hashes", lambda texts: held.append(sum(map(len, texts))) or hashes(texts))
    filters = language.Filters(["en"], np.ones((language.SLOTS, 1), np.uint8))
    texts = ["some words " * 4000] * 10
    assert language.decide(filters, np.zeros(1), texts)["score"].tolist() == [1.0] * 10
    assert sum(held) == sum(map(len, texts)) and max(held) <= 125_000



def test_pages_lose_what_neighbours_share(spark):
    def page(body):
        return f"<body><div>Top of site</div><div>{body} &amp; more</div><div>Imprint</div><script>x</script>"
    rows = [(1, "http://h.example/a/1", page("First")), (2, "http://h.example/a/2", page("Second")),
            (3, "http://other.example/", page("Alone")), (4, None, None), (5, "broken", ""),
            (6, "http://h.example/a/3", "<nav>N</nav><article><h1>T</h1><p>Top  of\nsite<p>x<aside>y</aside></article><p")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found == {1: "First & more", 2: "Second & more", 3: "Top of site\n\nAlone & more\n\nImprint", 4: "", 5: "",
                     6: "T\n\nTop of site\n\nx"}


def main_texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    return {r.page_id: r.text for r in page_text.extract_text(pages).collect()}


def test_story_beside_a_teaser_stays(spark):
    def page(n):
        return f"<div>Top of site</div><article>Teaser {n}</article><div>Story {n}</div><div>Imprint</div>"
    found = main_texts(spark, [(i, f"http://h.example/{i}", page(i)) for i in (1, 2)] + [(3, "http://alone.example/", page(3))])
    assert found == {1: "Teaser 1\n\nStory 1", 2: "Teaser 2\n\nStory 2", 3: "Teaser 3"}


def test_copies_of_a_page_keep_their_text(spark):
    def page(n, notice=""):
        return f"<div>Top of site</div><aside>{notice}</aside><div>Story {n}</div><div>Imprint</div>"
    rows = [(i, f"http://h.example/a?from={i}", page("A", f"notice {i // 2}")) for i in range(600)]
    found = main_texts(spark, rows + [(600, "http://h.example/b", page("B")), (601, "http://g.example/", page("C")),
                                      (602, "http://g.example/#top", page("C"))])
    whole = "Top of site\n\nStory C\n\nImprint"
    assert found == {i: "Story A" for i in range(600)} | {600: "Story B", 601: whole, 602: whole}


def test_longest_rule_decides(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    cases = {"http://a.EXAMPLE.org/es/x?q": ("example.org/es/", "block"), "https://example.org/en/12#t": ("example.org/en/1", "block"),
             "https://example.org/en/2": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"),
             "http://x.net/": (None, "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in cases], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == cases
    with pytest.raises(ValueError):
        url_rules.UrlTrie([("deny", "org/")])


def test_groups_of_near_duplicates(spark):
    base = words(120, 1, 5000).split()
    def edited(seed, n):
        rng, copy = random.Random(seed), list(base)
        for _ in range(n):
            copy[rng.randrange(len(copy))] = f"e{rng.random()}"
        return " ".join(copy)
    texts = ODD + [" ".join(base)] * 5 + [edited(i, i % 9) for i in range(60)] + [words(100, i, 5000) for i in range(20, 40)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), width=4).collect()}
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 5 * len(a & b) >= 4 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if group == (group := [group[g] for g in group]):
            break
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert sum(r.kept for r in found.values()) == len(set(group))


def test_short_texts_that_differ_by_a_word_are_linked(spark):
    # Eight words against the same without the last: four of five shingles.
    texts = [" ".join(f"p{i}x{k}" for k in range(n)) for i in range(300) for n in (8, 7)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), width=4).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_markup_inside_an_article_loses_nothing():
    def text(html):
        return page_text.main_text(page_text.page_lines(html), None)

    assert text("<article><p class='ad'>Buy<p>Story one<p>Story two</article>") == "Story one\n\nStory two"
    assert text("<main><div class='entry-header'><h1 class='header'>Title</h1></div>See <a class='related'>this</a> too"
                "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><div class='comments'>x</div></main>") == (
        "Title\n\nSee this too\n\na\n\nb\n\nc\n\nd")
    assert text("<div>" * 40_000 + "</p></span>" * 40_000 + "deep") == "deep"


def test_text_does_not_depend_on_partitions(spark):
    # Eight made-up pages of one template without marked parts.
    rows = [(i, f"http://a.org/p{i}", f"<div>Menu</div><div>Story {i}</div><div>Legal</div>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 3, 8):
        found = {r.page_id: r.text for r in page_text.extract_text(pages.repartition(parts)).collect()}
        assert found == {i: f"Story {i}" for i in range(8)}
