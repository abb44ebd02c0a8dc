"""Tests for main text extraction from HTML. All pages here are synthetic."""

import html
import random
import re
import string

import pytest

from stakewatch.llm import extraction, queries, wrappers
from stakewatch.llm.markup import parse
from stakewatch.llm.wrappers import Term, Wrapper
from stakewatch.sources.tables import read_table
from tests.llm.texts import prose

PAGES_SCHEMA = "page_id long, url string, html string"


def infer_wrapper(*pages):
    return Wrapper.of(*map(parse, pages))


def extract_texts(pages_df, *args, **options):
    return tuple(
        row.text
        for row in sorted(
            extraction.extract_main_text(pages_df, *args, **options).collect()
        )
    )


def test_mismatches_become_text_fields_optionals_and_repeats():
    wrapper = infer_wrapper(
        "<h2>Shop</h2><h1>A</h1><ul><li>x<li>y</ul>",
        "<h2>Shop</h2><pre>sale</pre><h1>B</h1><ul><li>z</ul>",
    )
    expected = "<body><h2>#same</h2>(<pre>#same</pre>)?<h1>#text</h1><ul>(<li>#text</li>)+</ul></body>"
    assert wrapper.expression() == expected
    alternating = infer_wrapper("<dt>a<dd>b<dt>c<dd>d", "<dd>e<dt>f").expression()
    assert alternating == "<body>((<dd>#text</dd>)?(<dt>#text</dt>)?)+</body>"


def test_wrapper_agrees_with_its_regex_and_accepts_all_training_pages():
    rng = random.Random(20)
    for _ in range(300):
        pages = [
            "".join(
                f"<h{level}></h{level}>"
                for level in rng.choices(range(1, 7), k=rng.randint(0, 5))
            )
            for _ in range(12)
        ]
        wrapper = infer_wrapper(*pages[:4])
        assert all(
            re.fullmatch(wrapper.expression(), f"<body>{page}</body>")
            for page in pages[:4]
        ), pages
        for page in filter(None, pages):
            is_matched = bool(
                re.fullmatch(wrapper.expression(), f"<body>{page}</body>")
            )
            assert wrapper.accepts(parse(page)[0].children) == is_matched


def test_siblings_missing_from_some_pages_become_optional():
    expected = "<body>(<h1>#same</h1>)?<h2>#text</h2>(<h3>#same</h3>)?</body>"
    assert infer_wrapper("<h1>a<h2>b<h3>c", "<h2>d").expression() == expected


@pytest.mark.parametrize("kinds", [5, 500])
def test_siblings_around_group_keep_positions_regardless_of_transition_count(kinds):
    header = 1
    members = range(2, kinds + 2)
    footer = kinds + 2
    transitions = [
        (header, -1),
        *((path, prev) for path in members for prev in (header, *members)),
        (footer, members[-1]),
    ]
    steps = (
        wrappers.Step(0, path, prev, "p", 0, 0, pages=1, holders=1, occurrences=1)
        for path, prev in transitions
    )
    actual = {
        term.path: (term.place, term.optional, term.repeated)
        for term in wrappers.resolve_terms(steps)
    }
    assert actual == {
        header: (0, False, False),
        **dict.fromkeys(members, (1, True, True)),
        footer: (2, False, False),
    }


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b>c<br>d<p>e &amp;\n &lt;f&gt;&nbsp;&#233;", "abc d e & <f> é"),
        (
            '<script>s="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2</p>',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>x</p><footer>tags</footer></article>",
            "T x",
        ),
        (
            '<main><p>a</p><div class="reader-comments"><p>long comment</p></div><p hidden>b<form>c</form></main>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>the <a href="x">whole</a> article</div></form>',
            "T the whole article",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<div>" * 5_000 + "<p>story</p><nav><p>Home</p><p>About</p></nav>", "story"),
        (
            "<p>a<span hidden>b<span>c</span>d</span>, <button>go</button>e<svg><text>f</text></svg>",
            "a, e",
        ),
        ("cut off <a href='x", "cut off"),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(page, text):
    assert extraction.extract_page_text(page, None) == text


@pytest.mark.parametrize(
    "page",
    [
        '<div class="page has-sidebar"><div class="content">{}</div><div class="sidebar">more</div></div>',
        '<nav>home</nav><article class="post has-comments share-enabled category-social tag-ads">{}</article>',
        '<form id="page"><nav>home</nav><div>{}</div></form>',
        "<article>{}<section><h2>2 replies</h2><article><p>Nice</article><article><p>Agreed</article></section>",
        "<article><header><p></p></header><article>{}</article></article>",
        '<article>{}<div id="disqus_thread">Nice</div><ins class="adsbygoogle">Buy</ins><ol class="commentlist"><li>1',
        '<article>{}<div role="alert">Saved</div><video>No player</video><object><p>No plug-in</p></object></article>',
        '<script src="a.js"/>run()</script><script src="b.js"/><article>{}</article><script>run()</script>',
        '<article><label>Size <button>go{}<div class="ad-leaderboard">Buy</div><div id="cookie-notice"><p>a<p>b</div>',
        '<header><a href="/">home</a><article>{}</article>',
        "<video>" * 50_000 + "<article>{}</article>",
    ],
    ids=[
        "frame named after its sidebar",
        "article named after its features",
        "site in one form",
        "comments as inner articles",
        "article in an article",
        "embedded comments and adverts",
        "notices and fallbacks",
        "scripts that close themselves",
        "controls that never close, and names that begin with furniture",
        "a header that never closes",
        "players that never close",
    ],
)
def test_extracts_article_without_headline(page):
    article = "<p>The first paragraph.</p><p>And the second one.</p>"
    assert (
        extraction.extract_page_text(page.format(article), None)
        == "The first paragraph. And the second one."
    )


def test_long_comments_and_plain_forms_are_removed_as_boilerplate():
    comments = (
        '<div class="comments"><nav>older</nav><article><p>'
        + "Very nice. " * 50
        + "</article></div>"
    )
    assert (
        extraction.extract_page_text(f"<div><p>Short.</p></div>{comments}", None)
        == "Short."
    )
    assert (
        extraction.extract_page_text(
            "<form><p>Please sign in to go on.</p></form>", None
        )
        == ""
    )


def unmarked_page(rng):
    """Return a page with no semantic markup, along with its expected article text."""
    blocks = [prose(rng, 5), *(prose(rng, 40) for _ in range(rng.randint(1, 5)))]
    links = "".join(f'<a href="/{i}">{prose(rng, 2)}</a>' for i in range(4))
    comments = "".join(
        f'<div class="r"><div class="u">{prose(rng, 1)}</div><p>{prose(rng, 50)}</div>'
        for _ in range(3)
    )
    body = [f"<h1>{blocks[0]}</h1>", *(f"<p>{block}</p>" for block in blocks[1:])]
    body.insert(2, '<div class="q">Sign up for our letter.</div>')
    cookie_notice = '<div class="n">We store small files.</div>' * (rng.random() < 0.5)
    page = f'{cookie_notice}<div class="a">{links}</div><div class="w"><div class="b">{"".join(body)}</div>'
    page += f'<div class="c">{comments}</div><div class="d">{prose(rng, 20)}</div></div><div>(c)</div>'
    return page, " ".join(blocks)


def test_per_host_wrapper_separates_article_from_template(spark):
    rng = random.Random(21)
    pages, articles = zip(*(unmarked_page(rng) for _ in range(60)))
    rows = [
        (
            page_id,
            f"https://{'Hot' if page_id % 3 else 'other'}.example.com/{page_id}",
            page,
        )
        for page_id, page in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).repartition(7)
    assert (
        tuple(
            row.text for row in sorted(extraction.extract_main_text(pages_df).collect())
        )
        == articles
    )
    wrappers_df = extraction.infer_wrappers(pages_df)
    assert dict(wrappers_df.groupBy("host").max("pages").collect()) == {
        "hot.example.com": 40,
        "other.example.com": 20,
    }
    other_host_terms = {
        Term(*row[1:])
        for row in wrappers_df.filter("host = 'other.example.com'").collect()
    }
    assert other_host_terms == set(infer_wrapper(*pages[::3]).terms.values())
    redesigned_df = spark.createDataFrame(
        [(1, "http://hot.example.com", "<nav>x</nav><main>new</main>")], PAGES_SCHEMA
    )
    assert (
        extraction.extract_main_text(redesigned_df, wrappers_df).first().text == "new"
    )


@pytest.mark.parametrize(
    ("layout", "article"),
    [
        (
            '<div class="post"><p>{0}</p><p>{1}</p></div><article><h2>{h}</h2><p>{short}</p></article>',
            "{0} {1}",
        ),
        (
            '<article><p>{0}</p><section id="related-work"><h2>{h}</h2><p>{1}</p></section></article>',
            "{0} {h} {1}",
        ),
        (
            '<article><p>{0}</p><div class="social"><h2>{h}</h2><p>{1}</p></div></article>',
            "{0} {h} {1}",
        ),
        (
            '<article><p>{0}</p><h2 id="social-impact">Social impact</h2><p>{1}</p></article>',
            "{0} Social impact {1}",
        ),
        (
            '<p>{0} It rose to <span class="share-price">5 dollars</span> today.',
            "{0} It rose to 5 dollars today.",
        ),
        (
            '<article><p>{0}</p><pre>x = 1 <span class="hljs-comment"># one</span></pre></article>',
            "{0} x = 1 # one",
        ),
        (
            '<div class="top"><h1>{h}</h1><p>{0}</p></div><div class="rest"><p>{short}</p></div>',
            "{h} {0} {short}",
        ),
        (
            '<div class="top"><h1>{h}</h1><p>{0}</p></div><div class="rest">{short}</div>',
            "{h} {0} {short}",
        ),
        ("<article><p>{0}</p><svg><path d='M0'><p>{1}</p></article>", "{0} {1}"),
        (
            '<div><p>{0}</p><div class="alert"><p>{short}</p></div><div class="ad">{h}</div><p>{1}',
            "{0} {short} {1}",
        ),
        (
            '<div class="widget"><p>{0}</p><p>{1}</p></div><nav><a href="/">{h}</a></nav>',
            "{0} {1}",
        ),
        (
            "<div><h1>{h}</h1><table><tr><th>Name<td>{0}<tr><th>Size<td>{1}</table></div>",
            "{h} Name {0} Size {1}",
        ),
        (
            '<table><tr><td><a href="/">{h}</a></td><td>{0}<br>{1}</td></tr></table>',
            "{0} {1}",
        ),
        (
            '<div><h1>{h}</h1></div><div class="row"><p>{0}</div><div class="row"><p>{short}</div>',
            "{h} {0} {short}",
        ),
        (
            '<div class="widget"><h3>{h}</h3><div>{0}<br>{1}</div></div><div class="sidebar">{short}',
            "{h} {0} {1}",
        ),
        (
            '<article class="cookies"><p>{0}</p><p>{1}</p></article><div class="f"><p>{h}</p></div>',
            "{0} {1}",
        ),
        (
            '<div><div class="post-header"><h1>{h}</h1></div><div class="post-content"><p>{0}</div></div>',
            "{h} {0}",
        ),
        (
            '<div><h1>{h}</h1><div class="a"><p>{0}</div><div><h2>Outlook</h2><p>{short}',
            "{h} {0} Outlook {short}",
        ),
        (
            "<article><p>{0}<div><div>{h}</div><p>{1}</div><div><div>{h}</div><p>{1}",
            "{0} {h} {1} {h} {1}",
        ),
        (
            "<nav><a href='/'>{short}</a><article><h1>{h}</h1><p>{0}</p></article>",
            "{h} {0}",
        ),
    ],
    ids=[
        "a teaser as the only article element",
        "a chapter named like furniture",
        "a last chapter with only such a name",
        "a heading named like furniture",
        "words named like furniture",
        "a comment in code",
        "a short rest beside the lead",
        "a short rest without paragraphs",
        "a drawing that never closes",
        "a call-out and an advert in the flow",
        "an article named like furniture",
        "a table of data",
        "a table as layout",
        "an article in rows",
        "an article without paragraphs in a widget",
        "an article about cookies",
        "a headline in the post's own header",
        "a last chapter with a standing heading",
        "steps at the end of an article",
        "a menu that never closes",
    ],
)
def test_preserves_article_text_with_and_without_wrapper(layout, article):
    rng = random.Random(24)
    format_args = [
        (
            (prose(rng, 50), prose(rng, 50)),
            {"h": prose(rng, 5), "short": prose(rng, 12)},
        )
        for _ in range(12)
    ]
    pages, articles = (
        [template.format(*args, **kwargs) for args, kwargs in format_args]
        for template in (layout, article)
    )
    for wrapper in (infer_wrapper(*pages), None):
        assert [
            extraction.extract_page_text(page, wrapper) for page in pages
        ] == articles


def varied_page(rng, layout):
    """Return a page in one of three layouts, along with its expected article text.

    Pages have unlabeled boilerplate, up to three comments and, in some layouts, page-specific IDs or classes.
    """

    def random_name():
        return "".join(rng.choices(string.ascii_lowercase, k=9))

    headline = prose(rng, 5)
    blocks = [prose(rng, rng.randint(3, 50)) for _ in range(rng.randint(1, 5))]
    body = [
        (
            f'<p id="{random_name()}" class="{random_name()}">{block}</p>'
            if layout == 2
            else f"<p>{block}</p>"
        )
        for block in blocks
    ]
    promo = rng.choice(["Sign up now.", "Get our letter.", "Try it free."])
    body.insert(rng.randint(1, len(body)), f'<div class="q"><p>{promo}</p></div>')
    comments = [
        f'<div class="u">{prose(rng, 1)}</div><p>{prose(rng, 60)}</p>'
        for _ in range(rng.randint(0, 3))
    ]
    comment_divs = "".join(f'<div class="r">{comment}</div>' for comment in comments)
    about = (
        "<div class='z'><p>"
        + "We have been in print for a hundred years. " * 20
        + "</p></div>"
    )
    page = [
        f'{about}<div class="a"><h1>{headline}</h1>{"".join(body)}<h3>Your say</h3>{comment_divs}</div>',
        f'<div class="t"><h1>The Site</h1></div><div class="b post-{rng.randrange(999)}"><header><h1>{headline}</h1>'
        f'</header><div class="c">{"".join(body)}</div></div><div class="d">{"".join(comments)}</div>{about}',
        f'<main><h1>{headline}</h1>{"".join(body)}<div class="e">{comment_divs}</div>{about}</main>',
    ][layout]
    return page, " ".join([headline, *blocks])


def test_mixed_layouts_require_wrapper_and_results_are_independent_of_partitioning(
    spark,
):
    rng = random.Random(25)
    pages, articles = zip(*(varied_page(rng, i % 3) for i in range(600)))
    assert not any(
        extraction.extract_page_text(page, None) == article
        for page, article in zip(pages, articles)
    )
    pages_df = spark.createDataFrame(
        [(n, f"http://example.com/{n}", page) for n, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    expected = set(infer_wrapper(*pages).terms.values())
    assert len(expected) > 1_000
    for num_partitions in (1, 7, 211):
        wrappers_df = extraction.infer_wrappers(pages_df.repartition(num_partitions))
        assert {Term(*row[1:]) for row in wrappers_df.collect()} == expected
    assert (
        extract_texts(pages_df) == extract_texts(pages_df, whole_terms=50) == articles
    )


def test_duplicated_article_is_not_treated_as_template():
    rng = random.Random(26)
    article = prose(rng, 40)
    pages = [
        f'<div class="ad">{prose(rng, 9)}</div><div class="x"><p>{article}</p></div>'
        for _ in range(40)
    ]
    assert extraction.extract_page_text(pages[0], infer_wrapper(*pages)) == article


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(22), 200_000)
    duplicate_page = "<div class='x'><p>same</p></div><div class='y'>too</div>"
    rows = [
        (1, None, "<p>no url"),
        (2, "junk", "plain"),
        (3, "http://a/", None),
        (4, "http://a/", ""),
    ]
    rows += [
        (5, "http://b/", f"<p>{long_text}"),
        *[(6, "http://c/", duplicate_page)] * 4,
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS wrapper"
    )
    result_df = extraction.extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        "no url",
        "plain",
        "",
        "",
        long_text,
        *["same too"] * 4,
    ]
    assert extraction.extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_data_matches_article_element_text(spark, sample_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.S)[1]
                )
            ).split()
        )

    expected = [
        (row.page_id, row.url, extract_article(row.html))
        for row in read_table(spark, sample_dir, "pages").collect()
    ]
    assert sorted(
        map(tuple, queries.main_texts(spark, sample_dir).collect())
    ) == sorted((*row, len(row[2])) for row in expected)
