import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import END, TEXT, conversation_digests, format_conversations, read_learned_texts, read_turns
from millrace.llm.html_text import extract_text, parse, render
from millrace.llm.warc import VERSION_LINE, read_warc, write_warc


def test_chat_format_reads_back_exactly(spark):
    # Conversations made up for the test, full of marks and escapes.
    rng = random.Random(1)
    bits = ["\\", "<|", "|", "<", ">", "\n", END, TEXT, "é😀", "a", "<\\|more|>", "$1", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "sys<|tem"]), "".join(rng.choices(bits, k=rng.randint(0, 9))), "x")
            for c in range(60) for t in range(rng.randint(1, 8))]
    rows += [(70, None, None, None, "x"), (None, 1, "assistant", "y", "x"), (71, 1, "user", "same", "x"), (71, 1, "user", "same", "x"),
             (72, 0, "assistant", "long " * 100_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    read = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                              read_learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    expected = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())):
        expected.setdefault(c, []).append((role or "", text or ""))
    for r in read.collect():
        assert [tuple(t) for t in r["turns"]] == expected.pop(r["conv_id"])
        assert r["learned"] == [t["text"] for t in r["turns"] if t["role"] == "assistant"]
    assert not expected
    assert conversation_digests(turns.limit(0)).count() == 0


def test_digests_equal_those_of_the_turns(spark):
    # Made up for the test: one role only, and byte order marks at both ends of texts.
    rows = [(1, t, "assistant", f"\ufeffturn {t} 😀\ufeff" * (t % 3)) for t in range(3000)] + [(2, 0, "user", "q"), (2, 1, "assistant", "\\<|")]
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        turns = [(role, text) for c, _, role, text in rows if c == r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
    assert len(found) == 2


def test_archives_with_record_marks_inside_payloads_read_back(spark, tmp):
    record = f"{VERSION_LINE}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    same = "<p>" + "same " * 300
    pages = [(i, f"http://x/{i}", f"page {i} " * i + record * (i % 3) + VERSION_LINE * (i % 2)) for i in range(40)]
    pages += [(50, "u v\r\n", same), (51, None, same), (52, "u", same), (60, "u", None), (61, "u", ""), (62, "é", "é" * 9000), (None, "u", same)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{tmp}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")  # splits begin inside records
    try:
        found = read_warc(spark, f"{tmp}/warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    payloads = {r["record_id"]: bytes(r["payload"]).decode() for r in found}
    revisits = {r["record_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"}
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    assert len(found) == len(pages)
    assert revisits == {name(50): name(52), name(51): name(52)}
    assert payloads == {name(i): "" if name(i) in revisits else h or "" for i, _, h in pages}


def test_archives_read_whole_when_the_splits_change_meanwhile(spark, tmp):
    pages = [(i, f"http://x/{i}", f"page {i} " * i + VERSION_LINE * (i % 2)) for i in range(60)]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
        records = read_warc(spark, f"{tmp}/warc")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1300")
        found = records.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["record_id"], bytes(r["payload"]).decode()) for r in found) == sorted((f"<urn:page:{i}>", h) for i, _, h in pages)


def test_records_without_an_http_header_keep_their_payload(spark, tmp):
    # Records made up for the test, as other tools write them.
    records = [("warcinfo", "application/warc-fields", "software: x\r\n\r\nmore"), ("conversion", "text/plain", "plain text"),
               ("resource", "text/html", "<p>a\r\n\r\n<p>b"), ("metadata", None, "k: v"), ("conversion", "text/plain", ""),
               ("request", "application/http; msgtype=request", "POST / HTTP/1.1\r\nHost: x\r\n\r\nbody")]
    with open(f"{tmp}/a.warc", "wb") as f:
        for i, (kind, content, block) in enumerate(records):
            about = f"WARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{i}>\r\n" + (f"Content-Type: {content}\r\n" if content else "")
            f.write(f"{VERSION_LINE}{about}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode())
    found = {(r["record_type"], r["record_id"]): bytes(r["payload"]).decode() for r in read_warc(spark, f"{tmp}/a.warc").collect()}
    assert found == {(kind, f"<urn:x:{i}>"): "body" if kind == "request" else block for i, (kind, _, block) in enumerate(records)}


def test_empty_archive(spark, tmp):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp}/warc")
    assert read_warc(spark, f"{tmp}/warc").count() == 0


def text_of(html):
    return render(parse(html))


def test_page_layout():
    assert text_of("<head><title>t</title></head><body><h1>A&amp;B</h1>one <b>two</b>\n three<br>four<p>five<p>six") == (
        "A&B\n\none two three\nfour\n\nfive\n\nsix")
    assert text_of("<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>z") == "- a\n- b\n  1. x\n  2. y\n- c\n\nz"
    assert text_of("<table><tr><th>name<th>n<tr><td>long name<td>1</table>") == "name       n\nlong name  1"
    assert text_of("<pre>a\n  b</pre>") == "a\n  b"


def test_layout_tables_keep_their_blocks():
    cell = "<h1>Title</h1><p>one<p>two<ul><li>a<li>b</ul><pre>x\n  y</pre>"
    assert text_of(f"<table><tr><td>{cell}</table>end") == "Title\n\none\n\ntwo\n\n- a\n- b\n\nx\n  y\n\nend"
    assert text_of("<table><tr><td>k<td>1<br>2<tr><td>long<td><p>3</p><tr><td>menu<td><p>a<p>b<tr><td>q<td>4</table>") == (
        "k     1 2\nlong  3\n\nmenu\n\na\n\nb\n\nq     4")


def test_attributes_and_tags_that_never_end():
    assert text_of("<p title=it's>one</p><p title = 'a>b' hidden=\"x>y\">no</p><i a=b=\"c>two") == "one\n\ntwo"
    assert text_of("<script>no</scripts></script >yes<a href='") == "yes"
    assert text_of("<svg><g a=b/><text>in</text></g></svg>&#" + "9" * 5000 + ";&#0000000065;") == "in \ufffdA"


@pytest.mark.parametrize("page", ["<a " * 300_000, "<b><table>" + "<div>" * 40_000 + "</b>" * 80_000, "<script>" + "</script " * 90_000,
                                  "<svg><path " + "=" * 900_000 + "/>", "<a b='c\"" * 90_000])
def test_broken_markup_takes_no_longer_than_other_pages(page):
    started = time.process_time()
    render(parse(page))
    assert time.process_time() - started < 20  # a second or so; minutes if any part were read again for each tag


def test_hidden_text_and_broken_markup():
    assert text_of("a<script>if (x</p>1) '<b>'</script><style>p{}</style><!-- no --> b") == "a b"
    assert text_of('<p hidden>no<p style="display: none">no<p>yes<div style="VISIBILITY:hidden">no</div>') == "yes"
    assert text_of("</div>x < y <b>z") == "x < y z"
    assert text_of("<div>" * 20_000 + "deep") == "deep"
    assert text_of("<table></table><td>cell</td></table>x<li>y</ul>") == "cellx\n- y"  # stray cell tags count for nothing


def test_content_ends_a_head_left_open():
    assert text_of("<html><head><title>t</title><meta charset=utf-8>\n<p>one<p>two") == "one\n\ntwo"
    assert text_of("<head><title>t</title> plain <b>text</b>") == "plain text"
    assert text_of("<head><noscript><img alt=no></noscript><script>no</script><style>no</style></head>yes") == "yes"


def test_drawings_and_formulas():
    assert text_of("<div>a<svg/>b<math />c</div>d") == "abc\nd"
    assert text_of('<svg viewBox="0 0 1 1"><title>no<desc>no</desc></title>no<g><path d="M0"/><text x=1>one</text>'
                   "<text>t<tspan>wo</tspan></text></g><style/></svg>end") == "one two end"
    assert text_of("<svg><defs><text>no</text></defs><text display='none'>no</text><text><![CDATA[a<b>c]]></text></svg>") == "a<b>c"
    assert text_of("<svg><foreignObject><p>in</p></foreignObject></svg><svg><g><p>out") == "in\n\nout"
    assert text_of("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> is") == "x=2 is"


def test_extraction_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "<p>a", None), (2, "b", "x")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, ""), (2, ""), (2, "b"), (None, "a")]
