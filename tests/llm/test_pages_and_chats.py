"""URL filter, chat format and fixity audit on small rows."""

import pytest
from pyspark.sql import functions as F

from docweave.llm import chat_format, fixity, url_filter
from docweave.llm.jobs import URL_RULES
from tests.llm import expected


def test_rules_and_parts_of_urls(spark):
    urls = {
        1: "https://A.Example.NET/en/1?x=/", 2: "http://x.net/de/", 3: "http://example.com/de/5#a", 4: "http://example.com/fr/5",
        5: "http://b.org/fr/", 6: None, 7: "no scheme/net/", 8: "http://x.net", 9: "http://notexample.com/de/", 10: "a://b.org/fr/://c.net/",
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge(pages, URL_RULES).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/"), 2: ("x.net", "/de/", "net/"), 3: ("example.com", "/de/5", "example.com/de/"),
        4: ("example.com", "/fr/5", None), 5: ("b.org", "/fr/", "org/fr/"), 6: ("", "", None), 7: ("", "", None), 8: ("x.net", "", None),
        9: ("notexample.com", "/de/", None), 10: ("b.org", "/fr/://c.net/", "org/fr/"),
    }


def test_trees_generalise_to_held_out_urls(spark):
    # Made-up URLs: long hosts with many digits and parameters are the ones to block.
    def url(k):
        return f"http://win-{k * 7919 % 99991}-now.site{k}.biz/a?id={k}&ref={k * 31}" if k % 2 else f"https://site.org/guide/page-{'abc'[k % 3]}"

    rows = spark.createDataFrame([(k, url(k), "block" if k % 2 else "allow") for k in range(400)], "page_id long, url string, verdict string")
    host, path = url_filter.host_and_path(F.col("url"))
    rows = rows.select("*", host.alias("host"), path.alias("path"))
    trees, suffixes = url_filter.fit(rows.where("page_id < 300"))
    described = url_filter._with_suffixes(url_filter.with_features(rows.where("page_id >= 300"), "url"), suffixes)
    judged = trees.transform(url_filter.VectorAssembler(inputCols=url_filter.FEATURES, outputCol="features").transform(described))
    assert judged.where("(prediction = 1) = (verdict = 'block')").count() >= 95


def test_undecided_urls_are_not_judged_by_their_suffix(spark):
    # Made-up hosts. The rules block .com pages in /de/ and allow .org pages in /fr/; all others are undecided.
    names = [f"{'abcdefgh'[k % 8] * (k % 11 + 1)}{k}" for k in range(200)]
    urls = [f"http://{n}.example.{s}/{p}/{k}" for k, n in enumerate(names) for s, p in [("com", "de"), ("org", "fr"), ("com", "en"), ("org", "en")]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, URL_RULES).where("rule is null").collect()
    by_suffix = {s: {r.host[:-4] + r.path: (r.verdict, r.p_block) for r in judged if r.host.endswith(s)} for s in (".com", ".org")}
    assert len(by_suffix[".com"]) == 200 and by_suffix[".com"] == by_suffix[".org"]


def test_a_large_host_counts_once(spark):
    # Made-up hosts that differ in the order of their letters only: one blocked host with 400 pages, 20 allowed ones with a page each.
    letters = "abcdefghijkl"
    hosts = [letters[k:] + letters[:k] for k in range(12)] + [letters[::-1][k:] + letters[::-1][:k] for k in range(9)]
    urls = [f"http://{hosts[0]}.example.com/de/x"] * 400 + [f"http://{h}.example.org/ed/x" for h in hosts[1:]] + [f"http://{hosts[5]}.example.info/de/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, {"com/de/": "block", "org/ed/": "allow"}).where("rule is null").collect()
    assert [r.verdict for r in judged] == ["allow"]


def test_labels_from_elsewhere(spark):
    # Made-up labels: pages with many digits are the ones to block. The only rule allows one of them.
    urls = [f"http://site{k}.example/{'7' * 20 if k % 2 else 'guide'}" for k in range(100)]
    labelled = spark.createDataFrame([(k, u, "block" if k % 2 else "allow") for k, u in enumerate(urls)] + [(100, None, None), (101, "a://b", "maybe")],
                                     "number long, address string, verdict string")
    pages = labelled.select("number", F.regexp_replace("address", "site", "other").alias("address"))
    judged = url_filter.judge(pages, {"other7.example/": "allow"}, "number", "address", labelled).where("number < 100").collect()
    assert {r.number for r in judged if r.verdict == "block"} == set(range(1, 100, 2)) - {7}


def test_no_pages(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), URL_RULES).count() == 0


# Made-up chat turns, with texts that look like control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "first"), (1, 2, "user", "second"), (1, 3, "assistant", "yes <|end|> \\ <\\|part|>"),
    (1, 4, "assistant", ""), (1, 5, "assistant", "<|start|>user<|message|>"), (2, 0, "user", None), (3, 1, "assistant", "b<"), (3, 0, "user", "|a"),
    (4, 0, "odd<|message|>role", "x"), (5, 0, "user", "same"), (5, 0, "user", "same"), (6, 0, None, "nobody"), (7, 0, "assistant", "line\n" * 3000),
]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    chats = chat_format.format_chats(turns)
    got = chats.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.read_loss(F.col("segments")).alias("loss")).collect()
    assert {r.conv_id: ([tuple(t) for t in r.t], r.loss) for r in got} == expected.chat(TURNS)
    first = chats.where("conv_id = 1").first().formatted
    assert first.startswith("<|start|>system<|message|>Be brief.<|end|><|start|>user<|message|>first<|part|>second<|end|>")
    assert chat_format.format_chats(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def archive(spark):
    pages = spark.range(2000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://a.org/"), "id").alias("url"),
        F.when(F.col("id") % 50 != 3, F.repeat(F.col("id").cast("string"), 300)).alias("html"))
    return fixity.warc_records(pages, pages_per_file=700).cache()


def test_records_lie_side_by_side(archive):
    rows = sorted((r.file, r.offset, r.length) for r in archive.collect())
    assert len({f for f, _, _ in rows}) == 3
    assert all(b[1] == a[1] + a[2] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


def test_audit_finds_exactly_the_damage(archive):
    broken = F.when(F.col("record_id").isin(5, 1999), F.lit(b"made-up damage")).otherwise(F.col("record"))
    extra = archive.where("record_id = 9").withColumn("offset", F.lit(1 << 33)).withColumn("record_id", F.lit(-1).cast("long"))
    replica = archive.unionByName(extra).withColumn("record", broken).where("record_id != 800").drop("digest")
    got = {(r.record_id, r.status) for r in fixity.audit(archive, replica).collect()}
    assert got == {(5, "changed"), (1999, "changed"), (800, "missing"), (-1, "extra")}
    assert fixity.audit(archive, archive).count() == 0
    assert fixity.audit(archive.limit(0), archive.limit(0)).count() == 0


def test_audit_equals_comparing_every_record(spark):
    """Replicas with made-up damage in many places, against a comparison of all records."""
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.org/").alias("url"), F.repeat(F.lit("x"), (F.col("id") % 91 * 40).cast("int")).alias("html"))
    first = fixity.warc_records(pages, pages_per_file=900).cache()
    hurt = F.when(F.xxhash64("record_id") % 17 == 0, F.lit(b"rot")).otherwise(F.col("record"))
    second = first.withColumn("record", hurt).where(F.xxhash64("record_id", F.lit(1)) % 29 != 0).drop("digest").cache()
    one, two = ({(r.file, r.offset): (r.record_id, bytes(r.record)) for r in x.collect()} for x in (first, second))
    want = {(i, "changed" if k in two else "missing") for k, (i, record) in one.items() if k not in two or two[k][1] != record}
    got = [(r.record_id, r.status) for r in fixity.audit(first, second).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 200


def test_rules_equal_trying_each_one(spark):
    hosts = ["net", "a.net", "example.net", "x.example.net", "anet", "example.com", "org", "b.org", "", "de.example.com", "net.org"]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/de/1", "/fr/", "/fr/en/?a=/de/"]
    urls = [f"{scheme}{h}{p}" for scheme in ("http://", "", "HTTPS://") for h in hosts for p in paths]
    got = {r.url: r.rule for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).join(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), "page_id").collect()}

    def fitting(url):
        host, _, path = url.partition("://")[2].partition("?")[0].partition("/")
        path = f"/{path}" if "/" in url.partition("://")[2].partition("?")[0] else ""
        fits = [r for r in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[len(r.split("/")[0]):])]
        return max(fits, key=len, default=None)

    assert got == {u: fitting(u) for u in urls}
