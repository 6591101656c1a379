"""Main text of hand-made pages, and exact round trips through WARC archives."""

import base64
import hashlib
import math
import random
import time
import zlib

from lakeworks.llm.html_text import extract_pages, extract_text, measure, parse
from lakeworks.llm.warc import open_store, read_archives, write_archives, write_record

PARAGRAPH = "Long sentences about one subject make up the body of an article, with few tags and few links. " * 3


def test_article_without_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head>
    <body class="menu-open"><header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><div id="main"><!-- <p>hidden</p> -->
    <article><header class="entry-header"><h1>Fish &amp;
       chips</h1></header><p>First <b>bo</b>ld&nbsp;word.<br>{PARAGRAPH}<p>Second &lt;p&gt; {PARAGRAPH}
    <div class="ad">Buy now</div><ul><li>item one<li>item two</ul><form><input value=x>Sign up</form></article>
    <aside>Aside</aside><section id="comments"><p>{PARAGRAPH}</p></section></div><footer>&copy; 2020</footer></body></html>"""
    text = " ".join(PARAGRAPH.split())
    assert extract_text(page) == f"Fish & chips First bold word. {text} Second <p> {text} item one item two"


def test_article_without_semantic_tags():
    links = "".join(f"<td><a href='/{i}'>topic {i}</a></td>" for i in range(30))
    page = f"<table><tr>{links}</tr></table><div><div><h2>Title</h2><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></div>"
    text = " ".join(PARAGRAPH.split())
    assert extract_text(page) == f"Title {text} {text}"


def test_wrappers_named_like_furniture_keep_the_article():
    text = " ".join(PARAGRAPH.split())
    body, sidebar = f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>", "<div class='sidebar'><p>Other pages of ours</p></div>"
    comment = f"<li class='comment'><article class='comment-body'><p>{PARAGRAPH * 3}</p></article></li>"
    for inner in (body, f"<article>{body}</article>"):
        for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='page has-sidebar'>", "</div>"), ("<form id='aspnetForm'>", "</form>"),
                           ("<form><div class='with-login'><main>", "</main></div></form>")):
            assert extract_text(f"<body><p>Intro</p>{start}{inner}{sidebar}{end}</body>").endswith(f"{text} {text}")
    comments = f"<section id='comments'><h2>Replies</h2><ol>{comment * 9}</ol></section>"
    assert extract_text(f"<div class='has-sidebar'><article>{body}</article>{comments}</div>") == f"{text} {text}"
    assert extract_text(f"<article>{body}</article>{comments}<form>Sign up</form>") == f"{text} {text}"


def test_titles_and_short_sections_belong_to_the_article():
    long, short = "word " * 80, "few words " * 10
    many, few = f"<p>{long}</p>" * 10, f"<p>{short}</p>" * 3
    links = "<ul>" + "<li><a href='/x'>another topic</a></li>" * 20 + "</ul>"
    want = f"Title {' '.join((long * 10).split())}"
    for tag in ("article", "div"):
        assert extract_text(f"{links}<{tag}><h1>Title</h1><div>{many}</div></{tag}>{links}") == want
        sections = f"<{tag}><h1>Title</h1><section>{many}</section><section>{few}</section></{tag}>"
        assert extract_text(f"{links}{sections}") == f"{want} {' '.join((short * 3).split())}"
    assert extract_text(f"{links}<h1>Title</h1><div>{many}</div>") == want


def test_only_whole_attributes_mark_furniture():
    for attributes in ("href='/hidden-gems'", 'href="/view?id=search"', "href=/a?role=menu", "aria-hidden='false'", "data-id='share'", "title='a hidden class=nav'"):
        tag = "a" if attributes.startswith("href") else "div"
        assert extract_text(f"<article><p>{PARAGRAPH}<{tag} {attributes}>kept</{tag}></p></article>").endswith("links. kept")
    for attributes in ("hidden", "HIDDEN=''", "title=x hidden", "style='color:red; display: none'", "data-x=1 class=share", "id = 'comments'"):
        assert extract_text(f"<article><p>{PARAGRAPH}</p><div {attributes}>dropped</div></article>").endswith("links.")


def test_tags_end_where_browsers_end_them():
    for tag in ('<a title="a <b> c">', """<a href="/x"">""", "<a title=don't>", "<a title='\">'>", '<a\n b = ">" c>', "<a =x>", "<a b=/>", '<a b="x"c="y>">'):
        assert extract_text(f"<article><p>{PARAGRAPH}{tag}kept</a> and more</p></article>").endswith("links. kept and more"), tag
    # A value that never ends doesn't swallow the page.
    assert extract_text(f'<article><p>{PARAGRAPH}</p><p title="open>one</p><p>two</p></article>').endswith("links. one two")
    assert extract_text("a<1, b<<c> d </ e>") == "a<1, b< d"


def test_sections_of_an_article_stay_whatever_their_names():
    for tag, attributes in (("section", "id='related-work'"), ("h2", "id='search'"), ("h2", "class='header'"), ("div", "class='section-header'"), ("div", "class='alert'"),
                            ("div", "class='footer-notes'")):
        page = f"<body><div>Menu of ours</div><article><p>{PARAGRAPH}</p><{tag} {attributes}>kept</{tag}></article><div>All rights reserved</div></body>"
        assert extract_text(page) == " ".join(PARAGRAPH.split()) + " kept", attributes


def test_deep_and_unclosed_tags_take_linear_time():
    n = 100_000
    started = time.monotonic()
    for page in ("<div>" * n, "<b><p>" * n, "<div>" * n + "</x>" * n, "<thead>" * n + "<li>" * n, "<a b='" * n, "<i>" * n + "<td>" * n, '<a b="x" ' * n, "<!" * n, "<" * n):
        extract_text(page + "text")
    assert time.monotonic() - started < 60


def test_density_by_its_formula():
    rng = random.Random(8)

    def page(depth):
        tag = rng.choice(["div", "p", "a", "ul", "section"] if depth else ["div"])
        return f"<{tag}>" + "".join(page(depth + 1) if rng.random() < 0.5 and depth < 6 else "word " * rng.randrange(30) for _ in range(rng.randrange(1, 5))) + f"</{tag}>"

    def count(node):
        """Characters, tags, characters in links and links below a node."""
        chars = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        below = [count(child) for child in node.children]
        total = [chars + sum(b[0] for b in below), sum(b[1] + 1 for b in below), sum(b[2] for b in below), sum(b[3] for b in below)]
        return [total[0], total[1], total[0], total[3] + 1] if node.tag == "a" else total

    for _ in range(200):
        root = parse(page(0))
        c_body, _, lc_body, _ = count(root)
        for node in measure(root):
            c, t, lc, lt = count(node)
            want = c / max(t, 1)
            if c and lc_body:
                ratio = c / max(lc, 1) * max(t, 1) / max(lt, 1)
                want *= math.log(ratio) / math.log(math.log(c / max(c - lc, 1) * lc + lc_body / c_body * c + math.e)) if ratio > 1 else 0
            assert math.isclose(node.density, want, rel_tol=1e-9, abs_tol=1e-9)


def test_odd_pages(spark):
    pages = [None, "", " ", "plain text", "a < b", "<p>cut &am", "<p>open <foot", "<a " * 50_000, "<div>" * 3_000 + "deep", "<p>" + "long " * 200_000]
    rows = [(i, None, p, "x") for i, p in enumerate(pages)] + [(1, "u", "", "x")]
    got = [tuple(r) for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()]
    want = ["", "", "", "plain text", "a < b", "cut &am", "open", " ".join(["<a"] * 49_999), "deep", ("long " * 200_000).strip(), ""]
    assert [r[2] for r in got] == want
    assert [r[3] for r in got] == list(map(len, want))


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(1)
    htmls = ["".join(chr(rng.randrange(32, 2000)) for _ in range(rng.randrange(3000))) for _ in range(40)]
    rows = [(i, rng.choice(["http://a.example/é ü", None]), rng.choice([*htmls, None, ""])) for i in range(150)]
    rows += [(500, "http://a.example", "WARC/1.1\r\n\r\n" * 1000), (500, "http://a.example", "WARC/1.1\r\n\r\n" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = write_archives(pages, str(tmp_path / "warc"))
    for range_bytes in (700, 1 << 20):
        got = read_archives(files, range_bytes).collect()
        newest = {}
        for page, _, html in rows:
            newest[html or ""] = max(page, newest.get(html or "", 0))
        want = [(p, len((h or "").encode()), digest(h), "response", None, (h or "").encode()) if newest[h or ""] == p
                else (p, len((h or "").encode()), digest(h), "revisit", newest[h or ""], None) for p, _, h in rows]
        assert sorted((*r[:1], *r[4:6], r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got) == sorted(want)


def test_pages_without_an_id_are_archived(spark, tmp_path):
    large = 2 ** 60 + 1
    rows = [(None, "a", "x"), (None, "b", "x"), (None, "c", "shared"), (large, "d", "shared"), (3, "e", "shared"), (None, None, None)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    got = [(r.page_id, r.url, r.record_type, r.refers_to) for r in read_archives(files).collect()]
    want = [(None, "a", "response", None), (None, "b", "response", None), (None, "c", "revisit", large), (large, "d", "response", None),
            (3, "e", "revisit", large), (None, None, "response", None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_reader_skips_damage_and_false_magic(spark, tmp_path):
    records = [write_record(i, None, b"\x1f\x8b\x08" * 50 + bytes([i]), digest("x"), 9, "2020-01-01T00:00:00Z") for i in range(6)]
    records[2] = records[2][:20] + b"\x00" * 9 + records[2][29:]
    noise = b"\x1f\x8b\x08" + b"noise" * 9 + zlib.compress(b"other", wbits=31)
    data = noise.join(records)
    store, path = open_store(str(tmp_path / "one.warc.gz"))
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)
    files = spark.createDataFrame([(str(tmp_path / "one.warc.gz"), len(data))], "path string, bytes long")
    assert sorted(r.page_id for r in read_archives(files, 64).collect()) == [0, 1, 3, 4, 5]


def test_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(pages).count() == 0
    assert read_archives(write_archives(pages, str(tmp_path / "none"))).count() == 0
