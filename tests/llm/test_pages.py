import base64
import hashlib
import io
import random
import time
import zipfile
from html import escape

import pytest
from coursepulse.llm.html_text import extract_main_text, main_text
from coursepulse.llm.web_archive import read_archives, stored_members, write_archives

# Made-up pages.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy now, a long and wordy advert that reads like prose.</div>
<article><h1>Head&amp;line</h1><p><b>First   one<br>goes on.<p>Sh&eacute;.</p><form>Name</form>
<section class="comments"><p>A reader says a lot about this article and more.</p></section></article>
<aside>Other news</aside><footer>&copy; us</footer>"""
DIVS = (
    "<body><div><a href=1>Home</a><br><a href=2>News</a><br><a href=3>More</a></div><div>"
    + "".join(f"<p>Paragraph {i} of a story that goes on for quite some words without links.</p>" for i in range(5))
    + "<p>Short.</p></div><div><a>x</a> <a>y</a> <a>z</a></div></body>"
)


def test_main_text_keeps_the_article_only():
    assert main_text(ARTICLE) == "Head&line\n\nFirst one goes on.\n\nShé."


def test_ratio_picks_the_region_without_semantic_tags():
    blocks = main_text(DIVS).split("\n\n")
    assert len(blocks) == 6 and blocks[-1] == "Short."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_short_parts_stay_with_their_article(tag):
    parts = [("p", "A paragraph of a long story. " * n) for n in (7, 20, 12)]
    long = "".join(f"<{name}>{text}</{name}>" for name, text in parts)
    short = "<section><h2>Notes</h2><p>See the annex.</p></section><div><p>Short.</p></div><table><tr><td>One</td></tr></table>"
    blocks = main_text(f"<body><div><a>Home</a></div><{tag}><h1>Title</h1>{long}{short}</{tag}></body>").split("\n\n")
    assert blocks == ["Title", *[text.strip() for _, text in parts], "Notes", "See the annex.", "Short.", "One"]


@pytest.mark.parametrize("wrapper, article", [
    ("content with-sidebar", "post category-social"), ("content sidebar", "post"), ("content", "social"), ("modal", "share"),
])
def test_names_never_remove_an_article(wrapper, article):
    comments = '<div class="comments"><article class="comment"><p>A reader says a lot about this.</p></article></div>'
    html = (
        f'<body><div class="{wrapper}"><article class="{article}"><p>The story <span class="share">Share</span> goes on.</p>{comments}'
        '</article></div><div class="sidebar"><p>Other stories of the day, told at some length.</p></div>'
    )
    assert main_text(html) == "The story goes on."


STORY = "A sentence of the story that goes on for quite some words without any link. " * 4
CLUTTER = [
    '<div class="comment-list"><p>A reader says a lot about this.</p></div>', '<div class="ad-slot">Buy this now!</div>',
    '<div id="cookieBanner">We value your privacy.</div>', '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>',
    '<section class="related_posts"><a href="/c">Another story</a></section>', "<form><label>Your comment</label></form>",
]


@pytest.mark.parametrize("clutter", CLUTTER)
@pytest.mark.parametrize("page", ["<article>{}</article>", "<div><div>{}</div></div>"])
def test_marked_parts_go_from_articles_and_from_plain_pages(page, clutter):
    if "<ul>" in clutter and "article" in page:
        pytest.skip("a list in an article is text")
    assert main_text(f"<body>{page.format(f'<p>{STORY}</p>')}{clutter}</body>") == STORY.strip()
    if "<ul>" not in clutter:
        assert main_text(f"<body>{page.format(f'<p>{STORY}</p>{clutter}')}</body>") == STORY.strip()


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><body><p>{}</p>", "<head><title>T</title><div>{}</div>",
    '<body><form id="page"><div>{}</div><input></form>', '<div class="no-comments">{}</div>', '<div class="modal">{}</div>',
    "<div><p><i>{}</p></i></div>",
])
def test_pages_never_lose_their_only_text(html):
    assert main_text(html.format(STORY)) == STORY.strip()


def test_short_blocks_beside_the_story_stay():
    html = f'<body><div><a href="/">Home</a></div><div><div>{STORY}</div><div>Short.</div></div><div>Last.</div><div>© us</div></body>'
    assert main_text(html).split("\n\n") == [STORY.strip(), "Short.", "Last."]


@pytest.mark.parametrize("html", ["<div>", "<i>", "<div class=ad>", "<b><div><i>"])
def test_time_grows_in_proportion_to_depth(html):
    start = time.process_time()
    main_text(html * 50_000 + "</b>" * 50_000 + "</section>" * 50_000 + "text")
    assert time.process_time() - start < 15


def test_generated_pages_give_back_their_article():
    made = random.Random(8)
    for _ in range(300):
        blocks = [" ".join(made.choices(["word", "Größe", "a<b", "R&D", "x"], k=made.choice([1, 3, 30, 80]))) for _ in range(made.randrange(2, 9))]
        blocks.append(STORY.strip())
        inside = "".join(
            made.choice(["<p>{}</p>", "<div><p>{}</p></div>", "<h2>{}</h2>", "<section>{}</section>", "<blockquote>{}</blockquote>"]).format(
                escape(block).replace(" ", made.choice([" ", "\n ", " <b></b>"]))
            )
            + made.choice(["", "", *[part for part in CLUTTER if "<ul>" not in part]])
            for block in blocks
        )
        around = [made.choice(CLUTTER) for _ in range(4)]
        assert main_text(f"<body>{''.join(around[:2])}<article>{inside}</article>{''.join(around[2:])}</body>").split("\n\n") == blocks


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<!", "<![x", "<!-- open", "<p", "</p>", "<nav>only menu</nav>"])
def test_main_text_of_odd_pages_does_not_fail(html):
    assert isinstance(main_text(html), str)


def pages(spark):
    rows = [(1, "http://a/1", ARTICLE), (2, None, ARTICLE), (3, "http://a/é\r\nx", None), (4, "u", ""), (5, "u", "é" * 50_000), (2, None, ARTICLE)]
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, html string, text string")


def test_extraction_returns_every_row(spark):
    rows = extract_main_text(pages(spark)).collect()
    assert len(rows) == 6 and all(row.n_chars == len(row.text) for row in rows)
    assert extract_main_text(pages(spark).where("false")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    write_archives(pages(spark), f"{tmp_path}/a", "2022-01-01T00:00:00Z")
    rows = sorted(read_archives(spark, f"{tmp_path}/a").collect(), key=lambda row: row.page_id)
    assert [(row.page_id, row.record_type, row.refers_to) for row in rows] == [
        (1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None),
    ]
    for row, html in zip(rows, [ARTICLE, ARTICLE, ARTICLE, "", "", "é" * 50_000]):
        payload = html.encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    for file in (tmp_path / "a").glob("part-*"):
        assert not file.stat().st_size or zipfile.ZipFile(file).testzip() is None
    write_archives(pages(spark).where("false"), f"{tmp_path}/b", "2022-01-01T00:00:00Z")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0


def test_small_payloads_are_always_responses(spark, tmp_path):
    write_archives(pages(spark), f"{tmp_path}/a", "2022-01-01T00:00:00Z", min_revisit_bytes=10_000)
    assert {row.record_type for row in read_archives(spark, f"{tmp_path}/a").collect()} == {"response"}


def test_zip64_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        for i in range(66_000):  # more members than the plain directory can count
            archive.writestr(str(i), str(i))
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"wide member")
    data = out.getvalue()
    members = stored_members(lambda at, n: data[at : at + n], len(data))
    assert len(members) == 66_001
    for name, content in (("0", b"0"), ("65999", b"65999"), ("wide", b"wide member")):
        at, n = members[name]
        assert data[at : at + n] == content
