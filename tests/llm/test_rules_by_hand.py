"""Licence phrases and address rules against plain-Python versions."""

from __future__ import annotations

import random
import re
from urllib.parse import urlsplit

from tillroll.llm.license_scan import scan_licences
from tillroll.llm.url_filter import RULES, judge_urls

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def test_licence_phrases(spark):
    draw = random.Random(8)
    words = ["under", "the", "MIT", "License", "apache", "version", "2", "cc", "by", "nc", "é", "x9"]
    rows = [(i, draw.choice([" ", "-", ".\n"]).join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(300)]
    rows += [(i, f"{t} {draw.choice(list(PHRASES)).upper()}, {draw.choice(list(PHRASES))}") for i, t in rows[:60]]
    rows.append((400, "word " * 300_000 + "CC-BY-NC"))
    expected = []
    for i, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(found))
            if found[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        expected.append((i, len(found), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    got = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, expected))


def test_address_rules(spark):
    draw = random.Random(9)
    hosts = ["example.org", "www.Example.org", "badexample.org", "a.com", "b.net", "com", "x.y.com", "org.net"]
    paths = ["", "/", "/es/a", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/x", "/de/y", "/DE/y", "/" + "p" * 50_000]
    rows = [(i, f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q=/es/', '#z'])}") for i in range(400)]
    rows += [(400, None), (401, "no address"), (402, "")]

    def fitting(url):
        parts = urlsplit(url or "")
        host, path = parts.netloc.lower(), parts.path
        fits = [
            (len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and host and path.startswith(rule[rule.index("/"):])
        ]
        return max(fits)[1:] if fits else (None, None)

    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    for i, url in rows:
        rule, verdict = fitting(url)
        assert got[i].rule == rule
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_unruled_addresses_follow_their_neighbours(spark):
    # Made-up addresses: the folder tells good from bad, and half of them have no rule of their own.
    rules = [("block", "a.net/offer"), ("allow", "a.net/page")]
    rows = [(i, f"http://{('a', 'a', 'x1', 'x2')[i % 4]}.net/{('offer', 'page')[i % 2]}/{i}") for i in range(400)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert sum(r.verdict == ("block", "allow")[r.page_id % 2] for r in got) >= 380
