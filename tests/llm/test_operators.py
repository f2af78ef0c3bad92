"""Corpus operators on small rows that the tests build.  All texts, urls and secrets are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_toxic
from martspark.llm import line_dedup, links, mixing
from martspark.llm.contamination import find_contamination
from martspark.llm.key_cascade import build_cascade
from martspark.llm.line_dedup import remove_repeated_lines
from martspark.llm.main_text import main_text
from martspark.llm.mixing import mix_sources
from martspark.llm.near_duplicates import near_duplicates
from martspark.llm.quality import fit_quality, quality
from martspark.llm.quality_rules import apply_quality_rules, fit_quality_rules, with_text_statistics
from martspark.llm.secrets import find_secrets, fit_secret_model, randomness, span_list
from martspark.llm.toxicity import fit_toxicity, maximal_segments, toxicity
from martspark.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 9))) for _ in range(3000)]


def prose(count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def checkpoints(spark):
    from martspark.session import checkpoint_root

    return checkpoint_root(spark)


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary, equal, nearly equal, null, empty, wordless and long texts, and a repeated row."""
    base = prose(200, 1)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    rows = [
        (1, base), (2, base), (3, near), (4, prose(200, 2)), (5, None), (6, ""), (7, " \n\t"), (8, "one two"),
        (9, "one two"), (10, prose(60_000, 3)), (4, prose(200, 2)), (None, prose(30, 4)),
        (11, f"{prose(12, 6)}\n\n{prose(60, 7)}"), (12, f"{prose(60, 7)}\n{prose(15, 8)}\n{prose(15, 8)}"),
    ]
    return spark.createDataFrame([(i, t, None, None if i == 8 else "s", None) for i, t in rows], SCHEMA)


def test_near_duplicates(documents, checkpoints):
    classes = [(row.doc_id, row.class_id) for row in near_duplicates(documents).collect()]
    assert len(classes) == documents.count()
    named = dict(classes)
    assert named[1] == named[2] == named[3] == 1 and named[9] == named[8] == 8
    assert all(named[i] == i for i in (4, 5, 6, 7, 10)) and named[None] is None
    assert near_duplicates(documents.limit(0)).count() == 0


def test_one_of_equal_and_similar_rows_stays(spark, checkpoints):
    base, other = prose(80, 1), prose(80, 2)
    near = f"{base} more"
    rows = [
        (5, base, "a"), (3, near, "b"), (3, near, "b"), (3, other, "c"), (None, base, "d"), (None, prose(9, 3), "e"),
        (None, prose(9, 3), "e"), (None, None, "f"), (None, None, "f"), (7, "", "g"), (8, None, "h"),
    ]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)
    kept = drop_near_duplicates(spark, made_up, "")
    assert kept.columns == made_up.columns
    assert sorted(row.node for row in kept.collect()) == list("bcefgh")
    assert drop_near_duplicates(spark, made_up.limit(0), "").count() == 0


@pytest.mark.parametrize("shared", [60, 240])
def test_comparisons_grow_with_the_lines_that_share_a_phrase(spark, checkpoints, monkeypatch, shared):
    """Unlike lines around one phrase, and as many near copies of one line."""
    compared = []

    def counted(pairs, *rest, similar=links._similar):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(links, "_similar", counted)
    lines = [f"{prose(20, 1)} {prose(6, 100 + number)}" for number in range(shared)]
    words = prose(60, 2).split()
    lines += [" ".join([*words[:at % 60], "new", *words[at % 60 + 1 :], str(at // 60)]) for at in range(shared)]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = remove_repeated_lines(rows).filter("removed = 0").count()
    assert kept == shared + 1
    assert sum(compared) <= 8 * shared


def test_no_pair_is_compared_twice(spark, checkpoints, monkeypatch):
    """Items 1 and 3 are similar; 2 only shares their bucket."""
    compared = []

    def noted(pairs, *rest, similar=links._similar):
        compared.extend(tuple(sorted(row)) for row in pairs.select("a", "b").collect())
        return similar(pairs, *rest)

    monkeypatch.setattr(links, "_similar", noted)
    members = spark.createDataFrame([(node, 7) for node in (1, 2, 3)], "node long, bucket long")
    sets = spark.createDataFrame([(1, [*range(9)]), (2, [*range(20, 29)]), (3, [*range(10)])], "node long, set array<int>")
    groups = links.group_similar(members, lambda nodes: sets.join(nodes, "node"), 0.8)
    assert {(row.node, row.component) for row in groups.collect()} == {(1, 1), (3, 1)}
    assert len(compared) == len(set(compared))


@pytest.mark.parametrize("rows, parts", [(1_000_000, 1), (150, 8)])
def test_few_links_are_joined_in_one_partition(spark, checkpoints, monkeypatch, rows, parts):
    """Chains of ten nodes; only rounds over more links than a partition holds are shuffled."""
    monkeypatch.setattr(links, "PARTITION_ROWS", rows, raising=False)
    written = []
    frame = type(spark.range(1))

    def counted(self, *rest, checkpoint=frame.checkpoint):
        written.append(checkpoint(self, *rest))
        return written[-1]

    monkeypatch.setattr(frame, "checkpoint", counted)
    chains = spark.range(400).filter("id % 10 > 0").selectExpr("id as a", "id - 1 as b")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {(row.node, row.component) for row in links.connected_components(chains).collect()}
        assert found == {(node, node - node % 10) for node in range(400)}
        assert {round.rdd.getNumPartitions() for round in written[1:]} == {parts}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repeated_lines(documents, checkpoints):
    rows = remove_repeated_lines(documents).collect()
    assert len(rows) == documents.count()
    text = {row.doc_id: row.text for row in rows}
    assert text[1] == prose(200, 1) and text[2] == text[3] == "" and text[5] is None and text[7] == " \n\t"
    assert text[11] == f"{prose(12, 6)}\n\n{prose(60, 7)}" and text[12] == prose(15, 8)


def test_similar_lines_share_a_bucket(spark):
    """Made-up pairs of 58 shingles each that differ in six: a similarity of 0.81."""
    rows = []
    for pair in range(3000):
        line = "".join(random.Random(pair).choices("abcdefghijklmnopqrstuvwxyz ", k=66))
        rows += [(2 * pair, line), (2 * pair + 1, line[:60] + "#" + line[61:])]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    buckets = line_dedup._signatures(line_dedup._lines(made_up)).select(
        F.floor(F.col("first.doc_id") / 2).alias("pair"), F.explode("buckets").alias("bucket")
    )
    found = buckets.groupBy("pair", "bucket").count().filter("count > 1").select("pair").distinct().count()
    assert found >= 0.965 * 3000


def test_few_hashes_of_each_shingle_find_similar_lines(spark):
    """Made-up lines of 18 to 300 characters, each with a copy that shares at least 0.8 of its shingles."""
    rows = []
    for pair in range(3000):
        length = (18, 66, 300)[pair % 3]
        line = "".join(random.Random(pair).choices("abcdefghijklmnopqrstuvwxyz ", k=length))
        near = {18: line + "#", 66: line[:60] + "#" + line[61:], 300: line[:90] + "#" + line[91:200] + "#" + line[201:]}
        rows += [(2 * pair, line), (2 * pair + 1, near[length])]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    signed = line_dedup._signatures(line_dedup._lines(made_up))
    assert signed._jdf.queryExecution().executedPlan().toString().count("partial_min(xxhash64(") <= 8
    buckets = signed.select(F.floor(F.col("first.doc_id") / 2).alias("pair"), F.explode("buckets").alias("bucket"))
    found = buckets.groupBy("pair", "bucket").count().filter("count > 1").select("pair").distinct()
    missed = spark.range(3000).join(found, F.col("id") == F.col("pair"), "left_anti").groupBy(F.col("id") % 3).count()
    assert all(row["count"] <= 0.015 * 1000 for row in missed.collect())


def test_mixing(documents, checkpoints):
    mixed = mix_sources(documents, (1.0, 2.0)).collect()
    assert len(mixed) == documents.count() and all(0 <= row.copies <= 3 for row in mixed)
    assert {(r.doc_id, r.copies) for r in mixed} == {
        (r.doc_id, r.copies) for r in mix_sources(documents.repartition(3), (1.0, 2.0)).collect()
    }
    assert mix_sources(documents.limit(0)).count() == 0


def test_mixing_keeps_columns_of_any_name(documents, checkpoints):
    names = ["rank", "whole", "part", "rest", "steps", "limits", "document", "target"]
    mixed = mix_sources(documents.select("*", *(F.lit(name).alias(name) for name in names)))
    assert mixed.columns == [*documents.columns, *names[:-1], "size", "source_size", "target", "copies"]
    assert mixed.select(*names[:-1]).distinct().collect() == [tuple(names[:-1])]


@pytest.mark.parametrize("step", [4096, 16])
def test_long_documents_do_not_end_a_sample(spark, checkpoints, monkeypatch, step):
    monkeypatch.setattr(mixing, "STEP_DOCUMENTS", step, raising=False)
    sizes = [*range(1000, 1010), *(20 + i % 40 for i in range(200))]
    rows = [(i, "w " * size, source) for source in "ab" for i, size in enumerate(sizes)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2).cache()
    for seed in (0, 1):
        taken = mix_sources(made_up, (1.0, 2.0), seed=seed).groupBy("source", "target")
        for row in taken.agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect():
            assert row.target - 60 < row.words <= row.target + 1e-6


def test_contamination_equals_a_direct_search(spark, documents, checkpoints):
    held = prose(200, 2).split()
    items = [(1, " ".join(held[40:60]).upper()), (2, "one two"), (3, None), (None, prose(200, 1)), (4, prose(50, 99)), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (100, 10_000_000):
        found = find_contamination(documents, benchmark, block_chars=block)
        rows = {r.doc_id: r.contamination for r in found.collect()}
        assert found.count() == documents.count()
        assert (rows[4].n_words, rows[4].n_hit, rows[4]["items"], rows[4].contaminated) == (200, 20, ["1"], True)
        assert (rows[8].n_hit, rows[8]["items"]) == (2, ["2"])
        assert rows[5].n_words == rows[10].n_hit == 0
        assert (rows[1].n_hit, rows[1]["items"], rows[1].contaminated) == (200, [], True)  # by an item without an id


def test_cascade_is_exact(spark, checkpoints):
    keys = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = build_cascade(keys)
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    nothing = build_cascade(keys.limit(0))
    assert keys.where(nothing.contains(F.col("key"))).count() == 0


def test_urls(spark, checkpoints):
    urls = ["http://a.Org/x", "https://www.free-bets.net/?q", "http://b.org/en/1", None, "no scheme", "ftp://x.com"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = judge_urls(pages, {"org/": "allow", "b.org/en/": "block"}).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.org", "/x", "org/", "allow"), ("www.free-bets.net", "/", None, "block"),
        ("b.org", "/en/1", "b.org/en/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.com", "", None, "allow"),
    ]


def test_main_text():
    page = (
        "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>Head &amp; line</h1>"
        "<p>One,  two\n three<p>Four <b>five</b><script>x='</p>'</script></article>"
        "<div class='comments'><p>me too, me too, me too</div><footer>c</footer>"
    )
    assert main_text(page) == "Head & line\nOne, two three\nFour five"
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    assert main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("picture", ["<svg viewBox='0 0 1 1'/>", "<math/>", "<svg><path d='M0'/>x</svg>"])
def test_main_text_goes_on_behind_a_picture(picture):
    assert main_text(f"<article><p>One {picture}two</p><p>Three</p></article>") == "One two\nThree"


def test_main_text_of_a_long_nested_article():
    body = [f"{prose(25, i)}, {prose(10, i + 50)}, {prose(15, i + 90)}" for i in range(30)]
    page = (
        "<body><nav>menu</nav><article><h1><a href=/1>Title</a></h1><blockquote>Short quote</blockquote>"
        f"<div>{''.join(f'<p>{text}</p>' for text in body)}</div><ul><li>one item</ul><section><p>Last words</p></section>"
        "<div><a href=/2>Another page</a> <a href=/3>One more page</a></div></article><div>outside</div></body>"
    )
    assert main_text(page).split("\n") == ["Title", "Short quote", *body, "one item", "Last words"]


def test_secrets(spark, documents):
    keys = ["".join(random.Random(i).choices("ABCDEFGHijklmnopqrstuvwxyz0123456789", k=40)) for i in range(40)]
    known = documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, f"token={key}") for i, key in enumerate(keys)], "doc_id long, text string")
    )
    model = fit_secret_model(known)
    texts = ["é token: abc password = 'hunter22'", "k gH7sKq92LmXzP0vTnB4cRw8YdE1fU6aJ", "AKIA" + "B7" * 8, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    found = find_secrets(rows, model).orderBy("doc_id").select(span_list(F.col("secrets"))).collect()
    assert [row[0] for row in found] == ["assign:13:33", "random:2:34", "access:0:20", ""]
    word = spark.range(1).select(randomness(F.lit(WORDS[0] * 4), model)).first()[0]
    assert word < 2.5


def test_statistics_equal_direct_counts(documents):
    for row in with_text_statistics(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    repeated = documents.sparkSession.createDataFrame([("a b c d a b c x\na\na",)], "text string")
    row = with_text_statistics(repeated).first()
    assert (row.n_repeat_words, row.n_dup_lines) == (6, 1)


def labelled(spark, kind):
    rows = [(prose(80, i) + (f" {kind} {kind}x {kind}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    return spark.createDataFrame(rows, "text string, label int")


def test_toxicity(spark, documents):
    assert maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    model = fit_toxicity(labelled(spark, "zzvile"))
    new = spark.createDataFrame([(prose(50, 900),), (prose(50, 901) + " zzvile zzvilex",), (None,)], "text string")
    clean, toxic, empty = (r[0] for r in new.select(toxicity("text", model)["score"]).collect())
    assert clean < 0.5 < toxic and empty < 0.5
    none = fit_toxicity(labelled(spark, "x").limit(0))
    assert all(0 <= r[0] < 0.01 for r in documents.select(toxicity("text", none)["score"]).collect())


def test_nothing_is_toxic_without_labels(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_toxic(spark, documents, str(tmp_path)).count() == documents.count()


def test_quality(spark, documents):
    rows = [(prose(80, i) if i % 3 else "buy|now!! " * 40 + str(i), int(i % 3 > 0)) for i in range(300)]
    sample = spark.createDataFrame(rows, "text string, label int")
    new = spark.createDataFrame([(prose(90, 999),), ("buy|now!! " * 35,)], "text string")
    model = fit_quality(sample)
    good, bad = (r[0] for r in new.select(quality(F.col("text"), model)).collect())
    assert good > 0.7 > bad
    assert [r.kept for r in apply_quality_rules(new, fit_quality_rules(sample)).collect()] == [True, False]
    assert documents.select(quality(F.col("text"), model).alias("q")).where("q between 0 and 1").count() == documents.count()
