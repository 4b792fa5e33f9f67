"""Each operator against a plain version of its rule, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from tillroll.llm.ball_tree import top_inner_products
from tillroll.llm.bpe_automaton import tokenise
from tillroll.llm.context_mixing import score_texts
from tillroll.llm.exact_dedup import duplicate_groups, without_duplicates
from tillroll.llm.length_buckets import best_boundaries, pack_by_length
from tillroll.llm.license_scan import scan_licences
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.site_lines import drop_site_lines
from tillroll.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.sources.tables import read_table

DOCS = "doc_id long, text string, id string, word string"  # two names that operators use inside


def made_up_words(seed: int, count: int) -> str:
    """Invented words, always the same for a seed."""
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abdeiknorstu", k=dice.randint(2, 8))) for _ in range(count))


def odd_documents(spark):
    """Made-up documents: nulls, empty and blank texts, copies, ties, a repeated row and a long text."""
    base = made_up_words(1, 80)
    edited = " ".join(["other", *base.split()[1:]])
    rows = [
        (1, base), (2, edited), (3, base), (4, None), (5, ""), (6, " \t\n"), (7, "two words"), (8, "Two  WORDS"),
        (9, made_up_words(2, 40_000)), (10, made_up_words(3, 30)), (10, made_up_words(3, 30)), (None, "two words"),
        (None, None), (11, "ünïcode ÄÖ <|endoftext|> 's 12345\u00a0\u2003x  \n\n y"),
    ]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def empty(df):
    return df.filter("false")


def test_exact_groups(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    expected = sorted(
        (str(i), str(max([x for x in ids if x is not None], default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    for bits in (16, 1):  # a crowded filter changes nothing
        found = duplicate_groups(docs, bits_per_row=bits).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == expected
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(list(groups))
    assert duplicate_groups(empty(docs)).count() == without_duplicates(empty(docs)).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    found = {i: i for i in sets}
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return {i: (len(sets[i]), found[i]) for i in sets}


def test_near_duplicates(spark):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None]
    chain = made_up_words(9, 60).split()
    for step in range(12):  # each text is close to the next only
        chain[step * 5] = f"changed{step}"
        rows.append((100 + step, " ".join(chain)))
    found = near_duplicates(docs.select("doc_id", "text").union(spark.createDataFrame(rows[-12:], "doc_id long, text string")))
    expected = brute_components(rows)
    for r in found.collect():
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == expected[r["doc_id"]]
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_duplicates(empty(docs)).count() == 0


def test_near_duplicates_of_documents(spark):
    docs = read_table(spark, SMALL, "documents")
    expected = brute_components([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == expected


def test_copies_that_are_only_near_their_original(spark):
    # Made-up texts: each copy changes ten words, so it is linked with the original but with no other copy.
    original, dice = made_up_words(5, 500).split(), random.Random(6)
    rows = [(0, " ".join(original))]
    for copy in range(1, 3001):
        words = list(original)
        for place in dice.sample(range(5, 495, 5), 10):
            words[place] = f"changed{copy}x{place}"
        rows.append((copy, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("component_id = 0").count() == len(rows)


def test_top_products(spark):
    dice = random.Random(4)
    rows = [(i, [dice.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)]  # ties
    rows += [(900, None), (901, [0.1, None] + [0.0] * 6), (902, [math.nan] * 8), (903, [math.inf] * 8)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, shard int")
    whole = {
        i: [math.floor(256 * x) for x in v] for i, v in ((r["vec_id"], r["embedding"]) for r in vectors.collect())
        if v and all(x is not None and math.isfinite(x) for x in v)
    }
    found = defaultdict(list)
    for r in top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5, shard_rows=60, block_rows=3).orderBy("rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert sorted(found) == [i for i in sorted(whole) if i % 50 == 0]
    for query, best in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        assert best == scores[:5]
    assert top_inner_products(vectors.filter("vec_id < 3"), vectors.filter("vec_id = 0")).count() == 2
    assert top_inner_products(empty(vectors), vectors).count() == 0


def test_tokens_match_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    docs = odd_documents(spark).select("doc_id", "text").union(read_table(spark, SMALL, "documents").select("doc_id", "text"))
    expected = []
    for row in docs.collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        text = plain.decode(ids, skip_special_tokens=False)
        expected.append((str(row["doc_id"]), len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    with open(path, encoding="utf-8") as file:
        found = tokenise(docs, file.read()).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in found) == sorted(expected)


def test_licences(spark):
    docs = spark.createDataFrame([
        (1, "This is released Under the-MIT license, under the MIT license."), (2, "CC BY-NC 4.0"), (3, None), (4, "the mit"),
        (5, "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so"),
    ], "doc_id long, text string")
    found = {r["doc_id"]: r for r in scan_licences(docs).collect()}
    assert (found[1]["n_words"], found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (11, 2, 3, 7)
    assert found[2]["base_labels"] == "cc-by-nc" and found[2]["first_word"] == 0
    assert found[3]["n_words"] == 0 and found[3]["first_word"] is None and found[3]["labels"] == ""
    assert found[4]["n_base"] == 0 and found[4]["score"] < 1
    assert found[5]["labels"] == "mit" and found[5]["base_labels"] == ""
    assert scan_licences(empty(docs)).count() == 0


def test_every_place_of_a_licence_notice(spark):
    notice = "released under the MIT license"
    text = " ".join(f"{made_up_words(i, 20)} {notice}" for i in range(4))
    found = scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found["spans"] == [f"mit:{start}-{start + 4}" for start in (20, 45, 70, 95)]


def test_url_rules_and_verdicts(spark):
    urls = [
        "http://A.org/x", "http://example.org/es/1", "https://www.example.org/en/12?a=1", "http://badexample.org/es/1",
        "http://a.com/fr/1", "http://a.com/de/1", "http://org", None, "no address", "x://a.net/q#f", "http://a.com?u=http://b.org/",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in judge_urls(pages, trees=2).collect()}
    rules = [found[i]["rule"] for i in range(len(urls))]
    assert rules == ["org/", "example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(6)] == ["allow", "block", "block", "allow", "allow", "block"]
    assert (found[0]["host"], found[9]["host"], found[9]["path"], found[7]["host"], found[10]["path"]) == ("a.org", "a.net", "/q", "", "")
    assert {found[i]["verdict"] for i in range(6, 11)} <= {"allow", "block"}
    assert judge_urls(empty(pages)).count() == 0


def test_learned_verdicts_follow_the_labels(spark):
    pages = spark.createDataFrame(
        [(i, f"http://{'spam' if i % 2 else 'good'}{i % 7}.{'zz' if i % 2 else 'aa'}/{'1234567' if i % 2 else 'page'}") for i in range(400)]
        + [(1000 + i, f"http://new{i}.net/{'7654321' if i % 2 else 'text'}") for i in range(20)],
        "page_id long, url string",
    )
    found = judge_urls(pages, rules=[("block", "zz/"), ("allow", "aa/")]).filter("page_id >= 1000").collect()
    assert all(r["rule"] is None and (r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found)


def test_shares_cover_sites_outside_the_training_sample(spark):
    # Made-up addresses: only the site tells whether a page without a rule is like the blocked ones.
    sites = range(1000, 1600)
    pages = spark.createDataFrame(
        [(-1, f"http://s{i}.com/p/{'q' if i % 2 else 'w'}{page}") for i in sites for page in range(5)]
        + [(i, f"http://s{i}.com/p/z1") for i in sites],
        "page_id long, url string",
    )
    rules = [("block", "com/p/q"), ("allow", "com/p/w")]
    found = judge_urls(pages, rules=rules, sample=100).filter("page_id > 0").collect()
    assert len(found) == len(sites)
    assert all(r["rule"] is None and (r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found)
    assert judge_urls(pages, rules=rules, sample=1).count() == pages.count()  # a sample of one kind


def test_toxicity_on_unseen_texts(spark):
    # Made-up texts: the marked ones hold one of three invented insults.
    def text(i):
        words = made_up_words(i, 60).split()
        for place in range(0, 60, 15) if i % 3 == 0 else ():
            words[place] = ["grumblor", "snarfwit", "blunkhead"][place // 15 % 3]
        return " ".join(words)

    rows = [(i, text(i)) for i in range(450)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    right = sum((found[i] >= 0.5) == (i % 3 == 0) for i in range(300, 450))
    assert right >= 145
    assert found[1000] == found[1001] < 0.5
    assert fit_toxicity([], []).score("anything") == 0.5


def test_text_scores(spark):
    docs = odd_documents(spark)
    held_out = F.col("doc_id") % 5 == 2
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split()) for r in docs.collect()]
    counts = Counter(x for i, words in rows if i is None or i % 5 != 2 for x in [*words, None])
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), len(words) + 1, sum(x in counts for x in [*words, None]),
         round(sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in [*words, None]), 4))
        for i, words in rows
    )
    for frequent in (200_000, 3):  # most words then meet their counts in the join
        found = score_texts(docs, held_out, frequent=frequent).collect()
        assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
        assert all(r["score"] < 0 and r["train_tokens"] == total for r in found)
    assert score_texts(empty(docs), held_out).count() == 0


def test_unseen_texts_need_fewer_bits_than_their_byte_entropy(spark):
    docs = read_table(spark, SMALL, "documents")
    unseen = docs.filter("doc_id % 7 = 2")
    counts = Counter(b"".join((r["text"] or "").encode().lower() for r in unseen.collect()))
    entropy = -sum(n / counts.total() * math.log2(n / counts.total()) for n in counts.values())
    found = score_texts(docs, F.col("doc_id") % 7 == 2).filter("held_out")
    assert found.agg(F.sum(F.col("score")) / F.sum(F.col("score") / F.col("bits_per_byte"))).first()[0] < 0.8 * entropy


def test_boundaries_have_the_least_padding():
    import numpy as np

    dice = random.Random(5)
    edges = np.array(sorted(dice.sample(range(1, 200), 9)))
    counts = np.array([dice.randint(1, 50) for _ in edges])

    def padded(tops):
        return sum(int(n) * min(t for t in tops if t >= e) for e, n in zip(edges, counts, strict=True))

    from itertools import combinations

    best = min(padded([*some, edges[-1]]) for some in combinations(edges[:-1], 2))
    assert padded(best_boundaries(edges, counts, 3)) == best


def test_batches_hold_the_budget(spark):
    docs = odd_documents(spark)
    found = pack_by_length(docs, token_budget=2_000, buckets=4).collect()
    assert len(found) == docs.count()
    batches = defaultdict(list)
    for r in found:
        assert r["n_tokens"] <= r["padded_length"]
        batches[r["batch_id"]].append(r)
    for rows in batches.values():
        assert len(rows) == 1 or len(rows) * rows[0]["padded_length"] <= 2_000
        assert sorted(r["batch_row"] for r in rows) == list(range(len(rows)))
    assert pack_by_length(empty(docs)).count() == 0


def test_site_lines(spark):
    pages = [(i, f"http://a.net/{i}", f"<nav>Home &amp; more</nav><p>text {i}</p><p>text {i}</p>") for i in range(6)]
    pages += [(10 + i, f"http://b{i}.net/", "<nav>Home &amp; more</nav><script>x</script>") for i in range(3)]
    pages += [(20, None, "<p>Home &amp; more</p>"), (21, "http://a.net/", None)]
    docs = spark.createDataFrame([(*x, "l") for x in pages], "page_id long, url string, html string, lines string")
    found = {r["page_id"]: r for r in drop_site_lines(docs).collect()}
    assert all(found[i]["text"] == f"text {i}\ntext {i}" and found[i]["n_dropped"] == 1 for i in range(6))
    assert all(found[i]["text"] == "Home & more" for i in (10, 11, 12, 20))
    assert found[21]["text"] == "" and found[21]["n_lines"] == 0
    assert drop_site_lines(empty(docs)).count() == 0
