"""Test article extraction on synthetic pages that mimic the layouts of common site generators.

Square brackets mark the expected article text. Placeholders are filled with new random text on every page:
p is a paragraph, s a sentence, h a heading and u a name.
"""

import random
import re

import pytest

from stakewatch.llm.extraction import extract_page_text
from stakewatch.llm.markup import parse
from stakewatch.llm.wrappers import Wrapper
from tests.llm.texts import prose

SITE_TEMPLATE = '<div id="top"><a href="/">Home</a> <a href="/about">About</a></div>{}<div id="bottom">(c) Example</div>'
WORD_COUNTS = {"p": 45, "s": 12, "h": 3, "u": 2}
WIDGET_TEMPLATE = '<div class="kit-widget kit-widget-{}"><div class="kit-widget-container">{}</div></div>'
HEADING = WIDGET_TEMPLATE.format("heading", "<h2>[{h}]</h2>")
TEXT = WIDGET_TEMPLATE.format("editor", "<p>[{p}]</p>")


def make_post_html(body_html):
    return '<div class="post"><h1>[{h}]</h1><p>[{p}]</p>' + body_html + "</div>"


LAYOUTS = {
    "a blog and its comments in one widget": (
        '<div class="widget"><div class="post"><h3>[{h}]</h3><div class="post-body">[{p}]<br>[{p}]</div></div>'
        '<div class="comments"><dl><dt>{u} said</dt><dd><p>{p}</p></dd></dl></div></div>'
    ),
    "a sidebar in a frame named after it": (
        '<div class="layout-sidebar"><div class="c"><h2>[{h}]</h2><p>[{p}]</p><p>[{p}]</p></div>'
        '<div class="sidebar"><p>{s}</p></div></div>'
    ),
    "every block a widget": f'<div class="kit">{HEADING.replace("h2", "h1")}{TEXT}{HEADING}{TEXT}</div>',
    "boxed headings and texts in turns": make_post_html(
        '<div class="a"><h2>[{h}]</h2></div><div class="b"><p>[{p}]</div>' * 2
    ),
    "chapters with headers": make_post_html(
        "<section><header><h2>[{h}]</h2></header><p>[{p}]</p></section>"
    ),
    "a heading in a box named header": make_post_html(
        '<div class="section-header"><h2>[{h}]</h2></div><p>[{p}]</p>'
    ),
    "cards with headers": make_post_html(
        '<div class="card"><div class="card-header"><h2>[{h}]</h2></div><p>[{p}]</div>'
        * 2
    ),
    "chapters with short minor headings": make_post_html(
        "<section><h4>[{u}]</h4><p>[{p}]</p></section>" * 2
    ),
    "headings that link to themselves": make_post_html(
        '<div class="c"><h2><a href="#here">[{h}]</a></h2><p>[{s}]</div>' * 2
    ),
    "a list of reviews": make_post_html(
        '<div class="c"><h2><a href="/shop">[{h}]</a></h2><p>[{p}]<p>[{p}]<p>[{p}]</div>'
        * 2
    ),
    "teasers after the text": make_post_html(
        "<p>[{p}]</p>" + '<div class="c"><h3><a href="/1">{h}</a></h3><p>{s}</div>' * 2
    ),
    "folding chapters": make_post_html(
        '<div class="item"><h2><button>[{h}]</button></h2><p>[{p}]</p></div>' * 2
    ),
    "a folded chapter": make_post_html(
        '<h2>[{h}]</h2><section hidden="until-found"><p>[{p}]</p></section><p hidden>{s}</p>'
    ),
    "a checklist": make_post_html(
        "<ul><li><label><input>[{s}]</label></li><li><label hidden>{u}</label>[{s}]</li></ul>"
    ),
    "a quotation with its source": make_post_html(
        "<blockquote><p>[{s}]</p><footer>[{u}]</footer></blockquote><p>[{p}]</p>"
    ),
    "the same command on every page": make_post_html(
        '<div class="highlight"><pre>[make install]</pre></div><p>[{p}]</p>'
    ),
    "a formula with its source": make_post_html(
        "<p><math><mi>[x]</mi><annotation>\\chi</annotation></math> [{s}]</p>"
    ),
    "an empty comment": "<!-->" + make_post_html("") + "<!-- end -->",
    "a comment with a stray mark": "<!-- start --!>" + make_post_html(""),
}


@pytest.mark.parametrize("name", LAYOUTS)
@pytest.mark.parametrize("page_count", [4, 40])
def test_extracts_full_article_without_boilerplate(name, page_count):
    rng = random.Random(25)
    layout = SITE_TEMPLATE.format(LAYOUTS[name])
    annotated_pages = [
        re.sub(r"{(\w)}", lambda match: prose(rng, WORD_COUNTS[match[1]]), layout)
        for _ in range(page_count)
    ]
    pages = [re.sub(r"[\[\]]", "", page) for page in annotated_pages]
    wrapper = Wrapper.of(*map(parse, pages))
    assert [extract_page_text(page, wrapper) for page in pages] == [
        " ".join(re.findall(r"\[(.*?)]", page)) for page in annotated_pages
    ]
