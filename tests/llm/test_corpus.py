from __future__ import annotations

import math
import random
import time
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import decontaminate, language, licences, mixing, queries, sharding, toxicity, warc
from roadpulse.session import new_work_dir
from tests.conftest import data_dir


def test_mix_comes_near_its_targets(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0]).toPandas()
    assert mixed["copies"].between(0, 3).all()
    mixed["taken"] = mixed["size"] * mixed["copies"]
    by_source = mixed.groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert (by_source["taken"] / by_source["target"]).between(0.97, 1.03).all()
    again = mixing.mix(docs.repartition(5), [5.0, 2.0, 1.0]).toPandas()
    assert again.set_index("doc_id")["copies"].to_dict() == mixed.set_index("doc_id")["copies"].to_dict()


def test_small_sources_with_long_documents_also_come_near_their_targets(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0]).toPandas()
    mixed["words"] = mixed["size"] * mixed["copies"]
    for _, rows in mixed.groupby("source", dropna=False):
        target, expected = rows["target"].iloc[0], rows["target"].iloc[0] / rows["source_size"].iloc[0]
        assert rows["words"].sum() == pytest.approx(target, rel=0.01)
        # Systematic sampling: no row is more than one copy off its expectation, and neither is their sum.
        assert rows["copies"].between(math.floor(expected), math.ceil(expected)).all()
        assert abs(rows["copies"].sum() - expected * len(rows)) < 1.001


def test_targets_stop_at_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 290, 1.0), ("d", 0, 5.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 740 / 3, "c": 370 / 3, "d": 0})


def test_mix_of_odd_documents(odd_docs):
    mixed = mixing.mix(odd_docs, [5.0, 2.0, 1.0])
    assert mixed.count() == odd_docs.count()
    assert {r.source for r in mixed.collect()} == {"a", "b", "c", None}
    taken = mixing.take(odd_docs, mixed)
    assert taken.columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0), [1.0]).count() == 0


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts and labels for the tests: some carry one to three insults among harmless words."""
    filler = "stone river cloud window paper garden letter music winter street".split()
    insult = ["idiot", "moron", "scum"]
    rows = []
    for i in range(400):
        words = [filler[(i * 7 + k * k) % 10] for k in range(5 + i % 20)]
        bad = i % 5 == 0
        rows.append((i, " ".join(words + [insult[(i // 5 + k) % 3] for k in range(1 + i // 5 % 3)] * bad), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_severity_of_held_out_texts_rises_with_insults(spark, insults, odd_docs):
    held_out = F.col("doc_id") % 4 == 3
    model = toxicity.severity_model(insults.select("doc_id", "text"), insults.where(~held_out).select("doc_id", "toxic"))
    assert list(model.thresholds) == sorted(model.thresholds)
    scored = toxicity.score(insults.where(held_out), model).join(insults.withColumnRenamed("toxic", "truth"), "doc_id").collect()
    assert sum(r.toxic == bool(r.truth) for r in scored) / len(scored) > 0.97
    mild, severe = model.chances("you idiot").sum(), model.chances("you idiot moron scum").sum()
    assert mild < severe
    assert toxicity.score(odd_docs, model).where("toxic").count() == 0
    assert toxicity.drop_toxic(odd_docs, model).count() == odd_docs.count()


def test_severity_without_labels(spark, odd_docs):
    model = toxicity.severity_model(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(odd_docs, model).where("toxic").count() == 0


def test_licence_notices(spark, odd_docs):
    texts = [
        (1, "Some text.\nReleased under the MIT license\nMore."),
        (2, "Licensed under CC-BY-NC 4.0!\nlicensed under the Apache License, version 2.0"),
        (3, "The license of the driver was lost under the bridge."),
        (4, licences.TEMPLATES[2][1].replace("subject to", "subject\nto")),
        (5, None),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "Apache-2.0"), (4, "MIT")}
    assert licences.find_licences(odd_docs).count() == 0


def test_licence_notices_within_longer_lines(spark):
    """Made-up notices that share their line or sentence with other words."""
    texts = [
        (1, "Copyright 2021 Jane Doe. Released under the MIT License."),
        (2, "Photos by Jane Doe, 2021. Licensed under CC BY 4.0."),
        (3, "The code of this page was released under the MIT License in May, and its photos are licensed under CC BY-SA 4.0 as well."),
    ]
    found = licences.find_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.passage) for r in found} == {
        (1, "MIT", "Released under the MIT License."),
        (2, "CC-BY-4.0", "Licensed under CC BY 4.0."),
        (3, "MIT", "released under the MIT License"),
        (3, "CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    }


def test_related_licences_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public License\nas published by the "
        "Free Software Foundation; either version {}\nof the License, or (at your option) any later version.\n\nIt comes without any warranty."
    )
    two, third = licences.BSD_CONDITIONS.replace(" 1.", "\n\n1.").replace(" 2.", "\n\n2."), licences.BSD_THIRD_CONDITION.replace(" 3.", "\n\n3.")
    texts = {
        "GPL-2.0": gnu.format("program", "General", "2"),
        "GPL-3.0": gnu.format("program", "General", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser General", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General", "3"),
        "BSD-2-Clause": two + "\n\nThis software is provided as is.",
        "BSD-3-Clause": two + third + "\n\nThis software is provided as is.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in licences.find_licences(docs).collect()) == list(enumerate(texts))


@pytest.mark.parametrize("least", [0.6, 0.8, 0.95])
def test_no_match_lacks_all_needed_words(least):
    for _, text in licences.TEMPLATES:
        grams = licences.template_bigrams(text)
        needed = licences.needed_words([grams], least)
        left = {g for g in grams if not any(n in w for n in needed for w in g.split())}
        assert 2 * len(left) / (len(grams) + len(left)) < least


def test_benchmark_items_are_found(spark, odd_docs):
    item = "which of these two rivers runs past the old mill and then turns north before it meets the sea near the harbour town"
    other = "name the three largest planets in order of their mass and say which of them has the most known moons today"
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    index = decontaminate.benchmark_index(items)
    filler = "plain words that say nothing much at all about anything " * 9
    texts = [
        (10, filler + item.upper() + ". " + filler),
        (11, filler),
        (12, item.replace("which of", "what of")),
        (13, " ".join(item.split()[:9]) + " " + filler),
        (14, other + " and " + item),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.contaminated(docs, index).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (12, 1), (14, 1), (14, 2)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, index).orderBy("doc_id").collect()] == [11, 13]
    assert decontaminate.drop_contaminated(odd_docs, index).count() == odd_docs.count()
    nothing = decontaminate.benchmark_index(items.limit(0))
    assert decontaminate.contaminated(docs, nothing).count() == 0


def test_every_similar_window_is_found(spark):
    """Made-up items of random words: with any one word replaced, each that stays similar enough is found."""
    draw = random.Random(3)
    items = [[f"w{draw.randrange(3000)}" for _ in range(draw.randint(45, 60))] for _ in range(20)]
    index = decontaminate.benchmark_index(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    similar = 0
    for i, words in enumerate(items):
        own = decontaminate.shingle_hashes(" ".join(words), 5)
        for place in range(len(words)):
            changed = [*words[:place], "other", *words[place + 1 :]]
            alike = index.similarity(decontaminate.shingle_hashes(" ".join(changed), 5), own)
            if alike >= 0.8:
                similar += 1
                found = index.found_in(" ".join(["before"] * 7 + changed + ["after"] * 9))
                # With a word near an end replaced, a window a few words off is just as similar.
                assert found[i][0] == pytest.approx(alike) and abs(found[i][1] - 7) <= 5
    assert similar > 500


def test_page_languages(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    pages = [
        (r.doc_id, f"https://host{r.doc_id % 9}.example.org/x", f"<html lang='{r.lang if r.doc_id % 3 else 'en'}'><p>{r.text}</p></html>", r.lang)
        for r in docs.where("doc_id % 50 = 0 and length(text) > 60").collect()
    ]
    pages += [(-1, None, None, None), (-2, "not an address", "", None), (-2, "not an address", "", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, truth string")
    found = language.page_languages(df, docs.where("doc_id % 50 != 0"))
    assert found.count() == len(pages)
    right = found.join(df.where("truth is not null"), "page_id").where("lang = truth").count()
    assert right / (len(pages) - 3) > 0.97
    assert language.page_languages(df, docs.limit(0)).where("lang is not null").count() == 0


def test_archives_are_read_back_whole_however_they_are_cut(spark):
    texts = [None, "", "short", "é" * 60, "é" * 60, "page\r\n\r\nWARC/1.1 \x1f " * 400, *[f"number {i} " * 40 for i in range(300)]]
    rows = [(i, f"http://example.org/{i} ä\n" if i % 2 else None, t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame([*rows, rows[2]], "page_id long, url string, html string")
    folder = new_work_dir(spark, "warc")
    warc.archive_pages(pages.repartition(3), folder)
    files = spark.read.parquet(f"{folder}/files")
    expected = Counter((f"urn:page:{i}", b"" if i == 4 else (t or "").encode()) for i, _, t in [*rows, rows[2]])
    for split_bytes in (100, 1_000, 1 << 20):
        records = warc.read_archives(spark, files, split_bytes).collect()
        assert Counter((r.record_id, bytes(r.payload)) for r in records) == expected
    revisits = [(r.record_id, r.refers_to, r.http_length) for r in records if r.record_type == "revisit"]
    assert revisits == [("urn:page:4", "urn:page:3", 120)]


def test_shards_are_even_and_stable(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    owners = sharding.slot_owners(names, 1009)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = sharding.slot_owners(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 9)
    assert moved < 0.1 * 1009
    placed = sharding.place(odd_docs, names)
    assert placed.columns == [c for c in odd_docs.columns if c != "shard"] + ["shard"]
    assert len({r.shard for r in placed.where("doc_id = 7").collect()}) == 1
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)


def test_documents_are_placed_whole(spark):
    documents = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    placed = queries.document_shards(spark, data_dir("odd"))
    assert placed.columns == [*documents.columns, "shard"]
    assert placed.drop("shard").exceptAll(documents).count() == 0 and placed.count() == documents.count()


def test_pipeline_keeps_clean_documents_once_per_group(spark):
    folder = data_dir("odd")
    out = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns == [*documents.columns, "shard"]
    leaks = queries.benchmark_leaks(spark, folder)
    assert out.count() > 0 and out.join(leaks, "doc_id").count() == 0


@pytest.fixture(scope="module")
def small_corpus(spark, tmp_path_factory):
    """Made-up tables for the tests: clean, toxic, copied, leaked and odd documents, with columns named like those stages add."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=6)) for _ in range(3000)]

    def prose(length=60):
        return " ".join(draw.choices(words, k=length))

    kept = {n: prose() for n in range(100)}
    toxic = {n: f"{prose(20)} idiot moron {prose(20)} scum" for n in range(100, 140)}
    copies = {n: kept[n - 200] for n in range(200, 220)}
    item = prose(20)
    leaks = {n: f"{prose(30)} {item} {prose(30)}" for n in range(300, 305)}
    odd = [(400, None), (401, ""), (None, prose()), (None, None), (1, kept[1])]
    rows = [*kept.items(), *toxic.items(), *copies.items(), *leaks.items(), *odd]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, "en", f"site{i % 3}") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "1 as _severity", "2 as _gone", "3 as _leaks", "4 as _copies")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(n, int(n >= 100)) for n in [*range(0, 100, 2), *range(100, 140, 2)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.remove_toxic, set(range(100, 140))),
        # The null text is like the empty one: both have no words.
        (corpus_pipeline.remove_near_duplicates, {*range(200, 220), 401}),
        (corpus_pipeline.remove_benchmark_leaks, set(range(300, 305))),
    ],
)
def test_each_filter_drops_what_it_should_and_nothing_else(spark, small_corpus, stage, gone):
    folder, docs = small_corpus
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    assert Counter(left.collect()) == Counter(r for r in docs.collect() if r.doc_id not in gone)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_short_benchmark_items_are_found_inside_longer_texts(spark, monkeypatch):
    items = [(1, "Name the longest river"), (2, "Why?"), (3, "Name the longest river of the old world today")]
    table = spark.createDataFrame(items, "item_id long, text string")
    index = decontaminate.benchmark_index(table)
    text = "stone wall and then name the LONGEST river, they said once more"
    assert index.found_in(text) == {1: (1.0, 4)}
    assert index.found_in("name the longest river") == {1: (1.0, 0)}
    assert index.found_in("name the longest bridge") == {}
    assert set(index.found_in(items[2][1] + " and why")) == {1, 2, 3}
    monkeypatch.setattr(decontaminate, "MOST_BYTES", 10)
    with pytest.raises(ValueError, match="too large"):
        decontaminate.benchmark_index(table)


def every_window(text, items, size=5):
    """Items in a text by comparing each window word for word, shingle weights included."""
    bags = {i: Counter(decontaminate.shingle_hashes(t, size).tolist()) for i, t in items}
    holders = Counter(h for bag in bags.values() for h in bag)
    weight = {h: math.log1p(len(items) / n) for h, n in holders.items()}
    hashes, found = decontaminate.shingle_hashes(text, size).tolist(), {}
    for item, bag in bags.items():
        width = min(bag.total(), len(hashes))
        for start in range(len(hashes) - width + 1):
            window = Counter(hashes[start : start + width])
            both, either = (sum(n * weight.get(h, math.log1p(len(items))) for h, n in c.items()) for c in (bag & window, bag | window))
            if both / either >= 0.8 and both / either > found.get(item, 0) + 1e-12:
                found[item] = both / either
    return found


def test_leaks_equal_a_comparison_of_every_window(spark):
    """Made-up items over few words, and texts with changed copies of them."""
    draw = random.Random(3)
    items = [(i, " ".join(draw.choices("abcdefghijklmnop", k=draw.randint(5, 40)))) for i in range(30)]
    index = decontaminate.benchmark_index(spark.createDataFrame(items, "item_id long, text string"))
    hits = 0
    for _ in range(60):
        words = draw.choice(items)[1].split()
        words[draw.randrange(len(words))] = "x"
        text = " ".join(draw.choices("abcdefgh", k=20) + words + draw.choices("abcdefgh", k=20) + draw.choice(items)[1].split())
        expected = every_window(text, items)
        assert {i: alike for i, (alike, _) in index.found_in(text).items()} == pytest.approx(expected)
        hits += len(expected)
    assert hits > 60


def test_visible_text_takes_time_in_proportion_to_the_page():
    page = "<p>a <b>c</b><!-- <x> --> d<script>if (a<b) x()</SCRIPT > e<nav>f < g"
    assert language.visible_text(page).split() == ["a", "c", "d", "e", "f", "<", "g"]
    # Made-up pages of about a megabyte on which nothing is ever closed.
    for unclosed in ("<!-- ", "<script ", "<", "<nav>", "<title><!--"):
        began = time.process_time()
        language.visible_text(unclosed * (1_000_000 // len(unclosed)))
        assert time.process_time() - began < 10
