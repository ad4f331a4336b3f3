"""Scores, shards, tokens, page texts and benchmark leaks on small tables made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from repolens.llm import bpe, decontaminate, html_text, quality, sharding, toxicity
from tests.llm.texts import documents, odd_texts


def by_id(df):
    return {r["id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: even ids are calm prose; odd ids shout, and every second of those insults."""
    rng = random.Random(3)
    calm = [rng.choice("abcdefg") + rng.choice(["lo", "ra", "ti"]) + rng.choice(["mon", "sel", "vin"]) for _ in range(300)]
    texts = []
    for i in range(600):
        words = [rng.choice(calm) for _ in range(rng.randrange(20, 90))]
        if i % 2:
            words = [w.upper() + "!!" for w in words]
        if i % 4 == 3:
            words[3:3] = ["you", "grumblenose" + rng.choice(["", "s", "ly"])]
        texts.append(" ".join(words))
    rows = [(i, 1 - i % 2, int(i % 4 == 3)) for i in range(400)]
    return documents(spark, texts), spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("operator", "truth"), [(quality.score_quality, lambda i: i % 2 == 0), (toxicity.score_toxicity, lambda i: i % 4 == 3)])
def test_held_out_scores_follow_the_labels(spark, labelled, operator, truth):
    docs, labels = labelled
    scores = by_id(operator(docs, labels))
    assert len(scores) == 600 and all(0 <= r["score"] <= 1 for r in scores.values())
    right = sum((scores[i]["score"] >= 0.5) == truth(i) for i in range(400, 600))
    assert right >= 190


@pytest.mark.parametrize("operator", [quality.score_quality, toxicity.score_toxicity])
def test_scores_without_labels_and_of_odd_rows(spark, labelled, operator):
    docs = documents(spark, odd_texts())
    docs = docs.union(docs.limit(1).selectExpr("null", *docs.columns[1:]))
    none = operator(docs, labelled[1].limit(0))
    assert {r["score"] for r in none.collect()} == {0.5} and none.count() == docs.count()
    assert operator(docs.limit(0), labelled[1]).count() == 0


def test_shards_fit_their_limit_and_split_only_where_needed(spark):
    texts = odd_texts() + ["equal row"] * 3
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("text = 'equal row'").withColumn("doc_id", F.lit(None).cast("long")))
    for limit in (10**9, 9000, 2500):
        rows = sharding.assign_shards(docs, limit=limit).collect()
        assert len(rows) == len(texts) + 3
        sizes = {}
        for r in rows:
            sizes.setdefault(r["shard"], []).append((r["size"], r["shard_bytes"]))
        for shard, members in sizes.items():
            total = sum(size for size, _ in members)
            assert {b for _, b in members} == {total}
            assert total <= limit or len([s for s, _ in members if s]) == 1
            if shard and "+" not in shard:
                parent = sum(sum(s for s, _ in m) for name, m in sizes.items() if name.startswith(shard[:-1]))
                assert parent > limit
    same = spark.createDataFrame([(1, "x" * 100)] * 9, "doc_id long, text string")
    assert sorted(r["shard_bytes"] for r in sharding.assign_shards(same, limit=250).collect()) == [100] + [200] * 8
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, scratch):
    docs = documents(spark, odd_texts())
    sharding.write_shards(docs, f"{scratch}/shards", limit=5000)
    assert spark.read.parquet(f"{scratch}/shards").count() == docs.count()


def test_written_shards_hold_every_row_once(spark, scratch):
    texts = ["a" * 40, "b" * 40, "a" * 40, None, "", "a" * 40]
    docs = documents(spark, texts * 8).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3))
    sharding.write_shards(docs, f"{scratch}/repeats", limit=200)
    back = spark.read.parquet(f"{scratch}/repeats")
    rows = lambda df: sorted(map(str, df.select(docs.columns).collect()))
    assert rows(back) == rows(docs)
    assert back.groupBy("shard").agg(F.sum(F.octet_length("text"))).filter("`sum(octet_length(text))` > 200").isEmpty()


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(5)
    pool = ["aaaa", "  ", "\n", "\t", "'s", "'LL", "<|endoftext|>", "é", "中文", "🙂", "12", "!!", " the", "　", "\x1c", "\x85", "Ab"]
    texts = odd_texts() + ["".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(200)]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(bpe.decode(bpe.encode(documents(spark, texts))))
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert found[i]["tokens"] == ids
        assert found[i]["text"] == (text or "")


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We store</div>
<{tag}><h1>Title &amp; {n}</h1><p><b>First {n}<br>line
 two<p>Second&nbsp;{n} &lt;x&gt;<!-- no --></p><div class="ad">Buy</div><form>Mail</form></{tag}>
<p>About this site</p><section id="comments"><p>I agree {n}</p></section><footer>&copy; me</footer>"""


def test_main_text_of_pages(spark):
    pages = [(i, "https://a.example/x?y", PAGE.format(tag="article", n=i)) for i in range(4)]
    pages += [(i, "http://B.example", PAGE.format(tag="div", n=i)) for i in range(10, 15)]
    pages += [(20, None, None), (21, "u", ""), (22, "v", "plain < text &amp; <b>more"), (23, "w", "<p" * 2000), (None, "v", "<!-- open")]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string").repartition(3)
    found = by_id(html_text.extract_text(docs))
    assert len(found) == len(pages)
    for i in (*range(4), *range(10, 15)):
        assert found[i]["text"] == f"Title & {i}\n\nFirst {i} line two\n\nSecond {i} <x>"
    assert [found[i]["text"] for i in (20, 21, 22, None)] == ["", "", "plain < text & more", ""]
    assert html_text.extract_text(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar widget"><article>{}</article></body>',
        '<div class="content no-sidebar"><p>{}</div><div class="sidebar">Side</div>',
        '<div id="menu"><main role="search">{}</main></div><p>Short',
        '<main><div class="widget"><article>{}</article></div></main><div class="comments"><article>I agree</article></div>',
        '<article class="comment">{}</article><div class="comments_area"><article>I agree, and at some length</article></div>',
        '<p>{}</p><div class="related-posts"><article>Other</article></div>',
    ],
)
def test_names_never_hide_the_article(page):
    assert html_text.main_text(page.format("The text of the page"), "[]", 0).removesuffix("\n\nShort") == "The text of the page"


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>No</title><style>p{{}}</style><body><p>{}",
        "<head><title>No</title></head><p>{}",
        '<svg class="a>b"/><p>{}<svg><title>No</title></svg>',
        "<svg/>{}<svg />",
    ],
)
def test_open_heads_and_empty_drawings_hide_no_text(page):
    assert html_text.main_text(page.format("The text of the page"), "[]", 0) == "The text of the page"


def test_benchmark_passages_are_found_in_edited_form(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [" ".join(word() for _ in range(40)) for _ in range(6)]
    texts, leaks = [" ".join(word() for _ in range(200)) for _ in range(30)], {}
    for i in range(0, 30, 3):
        item = items[i % 5].split()
        for _ in range(i % 4):
            item[rng.randrange(40)] = word()
        texts[i] = texts[i] + "\n" + " ".join(item).upper() + " " + texts[i + 1]
        leaks[i] = i % 5
    docs = documents(spark, texts + odd_texts())
    rows = [(i, t) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "two words")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {r["id"]: r["item"] for r in found} == leaks and len(found) == len(leaks)
    assert decontaminate.drop_leaks(docs, benchmark).count() == docs.count() - len(leaks)
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0 == decontaminate.find_leaks(docs.limit(0), benchmark).count()


def test_edited_copies_are_found_however_often_they_repeat(spark):
    # Made-up words: one whole copy of each item beside ten equal copies with another word, or cut short.
    item, other = ([f"{name}{i}" for i in range(40)] for name in ("word", "term"))
    copies = [item] + [[*item[:20], "new", *item[21:]]] * 10 + [other] + [other[:30]] * 10
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other))], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [" ".join(x) for x in copies]), benchmark).collect()
    assert [r["similarity"] for r in sorted(found, key=lambda r: r["id"])] == [1.0] + [77 / 80] * 10 + [1.0] + [0.75] * 10
    assert decontaminate.find_leaks(documents(spark, ["these words are in no item"]), benchmark).count() == 0


def test_the_closest_of_several_passages_counts(spark):
    # Made-up words: a quote of the item's first 22 words, and the whole item with every eighth word replaced.
    item, filler = [f"word{i}" for i in range(40)], [f"filler{i}" for i in range(300)]
    copy = ["other" if i % 8 == 7 else word for i, word in enumerate(item)]
    texts = [[*item[:22], *filler[:gap], *copy] for gap in (300, 10)] + [[*copy, *filler, *item[:22]]]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [" ".join(x) for x in texts]), benchmark).collect()
    assert {r["id"]: (r["start"], r["similarity"]) for r in found} == {0: (322, 0.825), 1: (32, 0.825), 2: (0, 0.825)}


def test_pipeline_stages_keep_the_document_columns(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
