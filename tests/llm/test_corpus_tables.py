"""Near-duplicate groups, archives, URL rules, shards and chats on small tables.

All rows are made up for the tests, control strings in chats included.
"""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairprice.llm import chat, components, shards, simhash, urls, warc


def groups_by_hand(prints, radius):
    prints = np.array(prints, np.uint64)
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= radius):
            a, b = label[i], label[j]
            if a != b:
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


@pytest.mark.parametrize("radius", [0, 1, 4])
def test_near_links_join_the_same_groups(spark, radius):
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 63, 5, dtype=np.uint64)
    prints = set()
    for k in range(600):
        value = int(base[k % 5])
        for bit in pick.integers(0, 64, pick.integers(0, 8)):
            value ^= 1 << int(bit)
        prints.add(value)
    prints = random.Random(1).sample(sorted(prints), len(prints))
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)],
                               "doc_id long, fingerprint long")
    found = components.connected_components(simhash.near_links(df, radius, chunk=50)).collect()
    found = {r.id: r.component for r in found}
    assert [found.get(i, i) for i in range(len(prints))] == groups_by_hand(prints, radius)


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(300))
    rows = [(5, long), (3, long + " end"), (9, None), (7, " "), (8, "other words here"), (None, long)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {5: 3, 3: 3, 9: 7, 7: 7, 8: 8, None: 3}
    assert {r.fingerprint for r in found if r.doc_id in (7, 9)} == {0}


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 200)] + [(300, 300), (None, 4)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 200)}}


def test_archives_hold_every_page_once(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/x y\n", big), (2, None, big), (3, "http://a", "small"), (4, "http://b", "small"),
            (5, "http://c", None), (None, "http://d", "no key"), (7, "http://e", big), (7, "http://e", big)]
    rows += [(k, "http://f", f"page {k} " * 50) for k in range(10, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    made = warc.write_warc(pages, f"{tmp_path}/one", shard_bytes=4000, roll_bytes=1000)
    warc.write_warc(pages.repartition(3), f"{tmp_path}/two", shard_bytes=4000, roll_bytes=1000)
    again = spark.read.parquet(f"{tmp_path}/two/_manifest")
    assert {tuple(r) for r in made.collect()} == {tuple(r) for r in again.collect()}
    assert made.count() > 5

    found = warc.read_warc(spark, f"{tmp_path}/one").collect()
    told = lambda html: (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    key = lambda r: (r[0] is None, r[0] or 0)
    assert (sorted(((r.page_id, r.payload_bytes, r.payload_digest) for r in found), key=key)
            == sorted(((k, *told(html)) for k, _, html in rows), key=key))
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.payload_bytes == 1200)
    assert kinds == [(1, "revisit", 7), (2, "revisit", 7), (7, "response", None), (7, "revisit", 7)]
    assert all(r.record_type == "response" for r in found if r.payload_bytes < 1000)


def test_files_roll_by_compressed_size(spark, tmp_path):
    pick = random.Random(9)
    pages = spark.createDataFrame([(k, "http://a", pick.randbytes(200_000).hex()) for k in range(60)],
                                  "page_id long, url string, html string")
    files = warc.write_warc(pages, f"{tmp_path}/pages").orderBy("part").collect()
    assert {f.shard for f in files} == {0} and len(files) > 2
    assert all(warc.ROLL_BYTES <= f.bytes < warc.ROLL_BYTES + 400_000 for f in files[:-1])


def test_written_rules_and_parts_of_urls(spark):
    rules = [urls.PathRule("allow", "org", "/"), urls.PathRule("block", "example.org", "/es/")]
    cases = {"http://www.Example.org/es/1?a=b": ("www.example.org", "/es/1", "example.org/es/", "block"),
             "https://example.org/en#x": ("example.org", "/en", "org/", "allow"),
             "http://example.org": ("example.org", "", None, "allow"),
             "http://notexample.com?u=http://x.org/": ("notexample.com", "", None, "allow"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = urls.judge_urls(pages, labels, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_mined_rules_block_what_labels_mark(spark):
    site = lambda k: "pills.example.net" if k % 4 == 0 else f"site{'abc'[k % 3]}.example.net"
    pages = spark.createDataFrame([(k, f"http://{site(k)}/en/{k}") for k in range(400)], "page_id long, url string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(200)], "doc_id long, quality int, toxic int")
    found = urls.judge_urls(pages, labels, []).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(0, 400, 4))


def test_small_hosts_get_rules_in_a_large_crawl(spark):
    pages = spark.range(20_000).select(
        F.when(F.col("id") < 10, F.array(F.lit("host=pills"), F.lit("host=net")))
        .when(F.col("id") < 20, F.array(F.lit("host=shop"), F.lit("path=casino")))
        .when(F.col("id") < 60, F.array(F.lit("host=shop"), F.lit("path=en")))
        .when(F.col("id") < 100, F.array(F.lit("host=news"), F.lit("path=casino")))
        .when(F.col("id") < 104, F.array(F.lit("host=rare")))
        .otherwise(F.array(F.lit("host=net"), F.lit("path=en"))).alias("tokens"),
        ((F.col("id") < 20) | F.col("id").between(100, 103)).alias("unwanted"))
    found = {tuple(r.tokens) for r in urls.mine_rules(pages).collect()}
    assert found == {("host=pills",), ("host=shop", "path=casino")}


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    pick = random.Random(8)
    rows = [(pick.sample("abcdefg", pick.randint(0, 5)), pick.random() < .6) for _ in range(250)]
    rules = set()
    for size in range(1, 6):
        for combination in map(set, itertools.combinations("abcdefg", size)):
            marks = [bad for tokens, bad in rows if combination <= set(tokens)]
            if sum(marks) >= 5 and sum(marks) / len(marks) >= .8:
                rules.add(frozenset(combination))
    found = {frozenset(r.tokens) for r in urls.mine_rules(
        spark.createDataFrame(rows, "tokens array<string>, unwanted boolean")).collect()}
    fits = lambda some: [any(rule <= set(tokens) for rule in some) for tokens, _ in rows]
    assert found <= rules and fits(found) == fits(rules) and any(fits(rules))


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one(n):
    assert sorted(shards.permute(np.arange(n), n, 3).tolist()) == list(range(n))


def test_shards_are_equal_and_reproducible(spark):
    df = spark.createDataFrame([(k, None if k % 7 == 0 else "é" * k) for k in range(101)], "doc_id long, text string")
    found = {r.doc_id: r for r in shards.deal(df, 8).collect()}
    assert found == {r.doc_id: r for r in shards.deal(df.repartition(5), 8).collect()}
    slots = [sorted(r.slot for r in found.values() if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {12, 13}
    assert found[3].size == 22 and found[7].size == 16 and found[7].text_crc32 == 0


def test_texts_with_marks_come_back(spark):
    texts = ["<|end|>\n", "<\\|end|>", "<", "|>\n", "</s>[INST] ok [/INST]", "", None, "$1 \\ <\\\\|"]
    turns = [(1, k, "assistant" if k % 2 else "us|er%7C", t) for k, t in enumerate(texts)]
    df = chat.gather(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    text = chat.format_chats(df).select("formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                        chat.loss_texts(F.col("formatted")).alias("loss")).first()
    assert [tuple(t) for t in text.turns] == [(role, said or "") for _, _, role, said in turns]
    assert text.loss == [said or "" for _, _, role, said in turns if role == "assistant"]


def test_layouts_are_told_by_their_fields(spark):
    rows = [("p", "c", None, None, None), (None, None, "do", None, "done"), (None, None, "do", "it", "done"),
            ("p", None, None, None, None)]
    df = spark.createDataFrame(
        rows, "prompt string, completion string, instruction string, input string, output string")
    found = [r[0] and [tuple(t) for t in r[0]] for r in df.select(chat.canonical_turns(df)).collect()]
    assert found == [[("user", "p"), ("assistant", "c")], [("user", "do"), ("assistant", "done")],
                     [("user", "do\n\nit"), ("assistant", "done")], None]


def test_null_texts_and_prompts_beside_messages_keep_the_conversation(spark):
    def turns(rows, schema):
        df = spark.createDataFrame(rows, schema)
        return [r[0] and [tuple(t) for t in r[0]] for r in df.select(chat.canonical_turns(df)).collect()]
    assert turns([("p", None), (None, "c"), (None, None)], "prompt string, completion string") == [
        [("user", "p"), ("assistant", "")], [("user", ""), ("assistant", "c")], None]
    assert turns([("do", None, None), ("do", None, "done")], "instruction string, input string, output string") == [
        [("user", "do"), ("assistant", "")], [("user", "do"), ("assistant", "done")]]
    said = [("user", "p"), ("assistant", "c")]
    assert turns([("p", said), ("q", said), (None, said), ("p", None)],
                 "prompt string, messages array<struct<role:string,content:string>>") == [
        said, [("user", "q"), *said], said, [("user", "p")]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert shards.deal(docs, 4).count() == 0
