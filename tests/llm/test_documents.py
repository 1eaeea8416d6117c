"""URL rules, quality rules, chat perspectives and source mixing, each against a plain version.

All texts, URLs and dialogues here are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm.chat_perspectives import END, rotate_perspectives
from cartwise.llm.quality_rules import apply_quality_rules
from cartwise.llm.source_mixing import block_order, flattened_weights, in_mixed_order, mix_sources, source_weights
from cartwise.llm.url_filter import filter_urls, repeated_addresses, url_address

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    None, "", "no scheme", "://", "http://example.net", "http://example.net/", "HTTPS://A.Example.NET/en/x?y#z",
    "http://example.net/EN/x", "http://notexample.com/de/x", "http://www.example.com/de/", "http://example.com/de",
    "http://a.b.c.org/fr/1", "http://org/fr/", "http://x.net?u=http://example.com/de/", "http://u@x.net:80/#/en/",
    "ftp://example.com/de/é ü", "http://.net/", "http://example.net./en/",
]


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules_match_a_plain_scan(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u, RULES) for i, u in enumerate(URLS * 2)}


def test_url_rules_with_many_rules_and_with_none(spark):
    many = [(f"s{i}.example", "/" + "a" * (i % 5), "block" if i % 2 else "allow") for i in range(3000)]
    urls = [f"http://w.s{i}.example/aaa{i}" for i in range(0, 4000, 37)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = spark.createDataFrame(many, "host string, path string, verdict string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found == {u: plain_verdict(u, many) for u in urls}
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), rules).count() == 0


ADDRESSES = {
    "http://www.Site.example:80/a/?utm_source=feed#top": "site.example/a", "https://u:p@site.example.:443/a": "site.example/a",
    "http://site.example/a?b=2&a=1&gclid=x": "site.example/a?a=1&b=2", "ftp://site.example/a/?a=1&&b=2": "site.example/a?a=1&b=2",
    "http://site.example": "site.example", "http://site.example/A": "site.example/A", "http://:80/": None, "://": None,
    "site.example/a": None, "": None, None: None,
}


def test_listed_addresses_are_blocked_unless_a_rule_decides(spark):
    urls = [*ADDRESSES, "http://site.example/a", "http://example.net/en/1", "http://example.net/en/1/", "http://example.net/en/1/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, listed string")
    made = dict(pages.select("url", url_address(F.col("url"))).collect())
    assert {u: made[u] for u in ADDRESSES} == ADDRESSES
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    repeated = repeated_addresses(pages)
    assert {tuple(r) for r in repeated.collect()} == {("site.example/a", 0), ("site.example/a?a=1&b=2", 2), ("example.net/en/1", 12)}
    found = {r.page_id: (r.listed, r.verdict) for r in filter_urls(pages, rules, listed=repeated).collect()}
    blocked, ruled = {1, 3, 11}, {13, 14}
    assert found == {i: (i in blocked | ruled, "block" if i in blocked else "allow") for i in range(len(urls))}
    assert {r.listed for r in filter_urls(pages, rules, listed=repeated.limit(0)).collect()} == {False}


def test_a_list_longer_than_the_pages(spark):
    listed = spark.range(50_000).select(F.concat(F.lit("s"), "id", F.lit(".example/x")).alias("address"), F.lit(None).cast("int").alias("spared"))
    pages = spark.range(49_900, 50_300).select(F.col("id").alias("page_id"), F.concat(F.lit("https://S"), "id", F.lit(".example/x/")).alias("url"))
    found = filter_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), listed=listed)
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(49_900, 50_000))
    assert found.count() == 400


TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "a b c d a b c", "x x x x x x", "the same line\nthe same line\n\nother\n \nthe same line",
    "é ü # $ % & | < > *", "non breaking space stays", "w " * 3000, " ".join(str(i) for i in range(200)),
    " ".join(str(i % 50) for i in range(200)), " ".join(str(i % 97) for i in range(120)),
]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "host" if i % 3 else None, 7) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, source string, kept int")
    rows = apply_quality_rules(docs).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: plain_measures(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_a_host_of_failures_loses_its_good_documents(spark):
    good, bad = " ".join(map(str, range(60))), "too short"
    rows = [(f"good{h}", good) for h in range(20) for _ in range(30)] + [("spam", bad)] * 300 + [("spam", good), ("tiny", bad)]
    kept = apply_quality_rules(spark.createDataFrame(rows, "source string, text string")).where("not base_failed")
    assert {r.source for r in kept.where("not kept").collect()} == {"spam"}
    assert kept.where("kept").count() == 600


def test_every_speaker_gets_the_whole_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Héllo"), (1, 3, "ann", None), (1, 3, "ann", None),
             (2, 0, "system", "alone"), (3, 0, None, "who"), (None, 0, "ann", "lost"), (None, 0, "bob", "lost too"), (4, None, "ann", "")]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.assistant) for r in out) == Counter(
        [(1, "ann"), (1, "bob"), (3, "unknown"), (None, "ann"), (None, "bob"), (4, "ann")])
    bob = next(r for r in out if (r.conv_id, r.assistant) == (1, "bob"))
    assert bob.rendered == (f"<|system|>\nBe kind.{END}<|user:ann|>\nHi{END}<|assistant|>\nHéllo{END}<|user:ann|>\n{END}")
    ann = next(r for r in out if (r.conv_id, r.assistant) == (1, "ann"))
    assert [ann.rendered[m.start:m.start + m.length] for m in ann.mask] == ["Hi" + END, END]


def plain_perspectives(turns):
    """Each conversation rendered whole, turn by turn."""
    out = {}
    for conv in {t[0] for t in turns}:
        said = sorted({(n, who, text) for c, n, who, text in turns if c == conv})
        for side in {who for _, who, _ in said} - {"system"}:
            done, mask = "", []
            for _, who, text in said:
                done += "<|system|>\n" if who == "system" else "<|assistant|>\n" if who == side else f"<|user:{who}|>\n"
                text = text.replace("<|", "<\\|") + END
                if who == side:
                    mask.append((len(done), len(text)))
                done += text
            out[conv, side] = (done, mask)
    return out


def test_dialogues_are_whole_whatever_their_turn_numbers(spark):
    turns = [(c, first + i, ["system", "ann", "bob", "eve"][i % 4 if i else 0], f"turn {i} <|end|>\n<|assistant|>\n")
             for c, first in ((1, 0), (2, 253), (3, 10**6)) for i in range(6 + 300 * (c == 3))]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.assistant): (r.rendered, [tuple(m) for m in r.mask]) for r in out} == plain_perspectives(turns)
    assert len(out) == 9 and {r.part for r in out} == {0}
    none = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert rotate_perspectives(none).count() == 0


def test_only_long_conversations_come_in_parts_with_what_leads_to_them(spark):
    turns = spark.range(1000).selectExpr(
        "1 as conv_id", "id as turn", "case when id = 0 then 'system' when id = 1 then 'shy' else concat('p', id % 2) end as role",
        "cast(id as string) as text")
    turns = turns.unionByName(turns.where("turn < 5").withColumn("conv_id", F.lit(2)))
    out = rotate_perspectives(turns, turns_per_part=50, whole_chars=2000, context_turns=3).collect()
    assert {(r.part, r.n_turns) for r in out if r.conv_id == 2} == {(0, 5)}
    long = [r for r in out if r.conv_id == 1]
    parts = {r.part for r in long}
    assert len(parts) > 3 and Counter(r.assistant for r in long) == {side: len(parts) for side in ("shy", "p0", "p1")}
    assert sum(r.n_turns for r in long) == 3 * 1000
    written = Counter()
    for r in long:
        assert r.rendered.startswith(f"<|system|>\n0{END}") and r.rendered.count(END) == r.n_turns + 4 * (r.part > 0)
        written.update(r.rendered[m.start:m.start + m.length].removesuffix(END) for m in r.mask)
    assert written == {str(i): 1 for i in range(1, 1000)}


def ideal_counts(weights, sizes, passed):
    """Documents of each stream after ``passed`` in all, when every stream flows by its weight until it runs out."""
    counts, active = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while passed > 1e-6 and active.any():
        flow = np.where(active, weights, 0) / weights[active].sum()
        step = min(passed, ((sizes - counts)[active] / flow[active]).min())
        counts, passed = counts + flow * step, passed - step
        active &= sizes - counts > 1e-6
    return counts


@pytest.mark.parametrize("weights", [[1.0], [1, 1], [5, 3, 1, 1], [0.001, 10, 3.3, 7.77], [*range(1, 40)], [1] * 20, [1] * 3000 + [900]])
def test_each_stream_stays_within_a_block_of_its_target_weight(weights):
    weights = np.array(weights, float)
    for sizes in (np.full(len(weights), 400_000 // len(weights)), np.arange(len(weights)) * 37 % 1000 + 1):
        seen, order = np.zeros(len(weights)), [*block_order(weights, sizes, 10)]
        assert len({*order}) == len(order) == (-(-sizes // 10)).sum()
        for n, (i, k) in enumerate(order):
            assert seen[i] == 10 * k
            seen[i] += min(10, sizes[i] - 10 * k)
            if n % (len(order) // 50 + 1) == 0:
                assert abs(seen - ideal_counts(weights, sizes, seen.sum())).max() <= 10 + 1e-3
        assert (seen == sizes).all()


def test_thousands_of_sources_each_keep_their_weight(spark):
    docs = spark.range(24_000).selectExpr("id as doc_id", "case when id % 1200 > 0 then concat('s', id % 1200) end as source")
    rows = in_mixed_order(mix_sources(docs, source_weights(docs), block_docs=4)).collect()
    for n in (6000, 12_000, 18_000):  # 5, 10 and 15 documents of each source, null among them
        seen = Counter(r.source for r in rows[:n])
        assert len(seen) == 1200 and all(abs(c - n / 1200) <= 4 for c in seen.values())


def test_mixing_keeps_all_rows_and_holds_the_weights(spark):
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "case when id % 3 = 0 then 'hot' when id % 3 = 1 then concat('s', id % 7) end as source", "'t' as mix_slot")
    mixed = mix_sources(docs, {"hot": 2.0, "s1": 1.0}, block_docs=10, other_weight=1.0)
    rows = in_mixed_order(mixed).collect()
    assert sorted(r.doc_id for r in rows) == list(range(9000))
    seen = Counter()
    for n, r in enumerate(rows[:1600], 1):  # s1 has 429 documents, a quarter of these and more
        seen["hot" if r.source == "hot" else "s1" if r.source == "s1" else "others"] += 1
        assert abs(seen["hot"] - n / 2) < 20 and abs(seen["s1"] - n / 4) < 20
    assert mix_sources(docs.limit(0), {"hot": 1.0}).count() == 0
    assert mix_sources(docs, {}).count() == 9000
    assert flattened_weights(docs)["hot"] == 3000 ** 0.5
    with pytest.raises(ValueError):
        mix_sources(docs, {"hot": 0.0})


def test_repeated_rows_and_keys_are_all_mixed(spark):
    docs = spark.createDataFrame([(None, "a")] * 50 + [(7, "a")] * 150 + [(8, None)] * 100, "doc_id int, source string")
    mixed = mix_sources(docs, {"a": 1.0}, block_docs=10)
    assert mixed.count() == 300 and mixed.select("source", "mix_slot", "mix_offset").distinct().count() == 300


def test_repeated_weights_repeat_no_document(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(100)], "doc_id int, source string")
    weights = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, block_docs=5)
    assert mixed.count() == mixed.select("doc_id").distinct().count() == 100
    assert mixed.where("mix_slot < 8 and source = 'a'").count() == 30


def test_a_small_host_among_many_of_one_document_isnt_judged_by_itself(spark):
    good, bad = " ".join(str(i) for i in range(60)), "too short"
    rows = [(f"h{i}", bad if i % 4 == 0 else good) for i in range(500)] + [("small", bad), ("small", bad), ("small", good)]
    rows += [("spam", bad)] * 40
    hosts = apply_quality_rules(spark.createDataFrame(rows, "source string, text string")).groupBy("source").agg(
        F.max("host_rejected").alias("rejected"), F.count_if("kept").alias("kept")).collect()
    assert {r.source for r in hosts if r.rejected and not r.source.startswith("h")} == {"spam"}
    assert next(r.kept for r in hosts if r.source == "small") == 1
