"""Input that must not stall, starve or mislead an operator."""

from __future__ import annotations

import json
import os
import random
import time

from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import made_up_words
from tillroll.llm.ball_tree import top_inner_products
from tillroll.llm.bpe_automaton import MergeAutomaton
from tillroll.llm.near_dedup import followed_pairs, near_duplicates, shingle_set
from tillroll.llm.site_lines import drop_site_lines, html_lines


def test_openings_without_an_end_are_read_once(spark):
    pages = [(1, "<p>a</p>" + "<!-- x <script> " * 20_000), (2, "a<!-- b --><SCRIPT>c</Script >d<p>e <!-- f"), (3, "a < b <br>c <d" * 2)]
    started = time.time()
    lines = {r.i: r.lines for r in spark.createDataFrame(pages, "i int, html string").select("i", html_lines(F.col("html")).alias("lines")).collect()}
    assert time.time() - started < 20
    assert lines[1][0] == "a" and lines[2] == ["a d", "e <!-- f"] and lines[3] == ["a c <d"] or lines[3][0].startswith("a")


def test_site_lines_match_counting(spark):
    draw = random.Random(1)
    pages = []
    for i in range(120):
        host = draw.choice(["a.org", "b.org", "b.org", "c.org"])
        lines = draw.sample(["menu", "footer", "login", "news"], 2) + [f"line {draw.randint(0, 60)}" for _ in range(3)]
        pages.append((i, f"http://{host}/{i}", lines))
    held = {}
    for _, url, lines in pages:
        for line in set(lines):
            held.setdefault((url.split("/")[2], line), []).append(line)
    totals = {}
    for _, url, _ in pages:
        totals[url.split("/")[2]] = totals.get(url.split("/")[2], 0) + 1

    def stays(url, line):
        host = url.split("/")[2]
        n = len(held[host, line])
        return n < 3 or n <= 0.2 * totals[host]

    table = spark.createDataFrame([(i, u, "".join(f"<p>{x}</p>" for x in ls)) for i, u, ls in pages], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in drop_site_lines(table).collect()}
    assert got == {i: "\n".join(x for x in ls if stays(u, x)) for i, u, ls in pages}


def test_repeated_query_rows_are_one_query(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    asked = vectors.filter("vec_id = 3")
    found = top_inner_products(vectors, asked.union(asked), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [8, 7, 6, 5, 4]


def test_a_long_run_without_a_break_is_encoded_in_linear_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        automaton = MergeAutomaton.compiled(json.loads(file.read()))
    text = "".join(random.Random(2).choices("abcdeinorst", k=400_000))
    started = time.time()
    ids = automaton.encode(text)
    assert time.time() - started < 10
    assert automaton.decode(ids) == text


def test_shingles_do_not_depend_on_where_a_text_is_cut():
    words = made_up_words(4, 9_000).split()
    parts = set(shingle_set(" ".join(words[:5_000])).tolist()) | set(shingle_set(" ".join(words[4_996:])).tolist())
    assert set(shingle_set(" ".join(words)).tolist()) == parts
    assert len(shingle_set("x" * 3_000_000)) == 1


def test_real_copies_stand_out_among_texts_that_share_a_passage(spark):
    passage = made_up_words(1, 84)
    docs = [(i, f"{passage} {made_up_words(10 + i, 20)}") for i in range(1200)]
    for i in range(100):
        own = made_up_words(9_000 + i, 20).split()
        docs.append((5_000 + i, " ".join([passage, *own])))
        docs.append((6_000 + i, " ".join([passage, *own[:9], *made_up_words(7_000 + i, 11).split()])))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    assert all(found[6_000 + i] == 5_000 + i for i in range(100))
    assert all(found[i] == i for i in range(1200))


def test_only_documents_near_a_linked_one_are_followed(spark):
    near = [(i, j) for i in range(10, 40) for j in range(10, 40) if i != j] + [(5, 2), (2, 5), (1, 2), (2, 1), (7, 3), (3, 7)]
    partners = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (8, 9), (9, 8)], "id long, partner long")
    components = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)], "id long, component long")
    found = followed_pairs(spark.createDataFrame([*near, (3, 8)], "id long, other long"), partners, components)
    assert sorted(map(tuple, found.collect())) == [(1, 5), (1, 7), (3, 9)]
