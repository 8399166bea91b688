"""Pages whose layout or names mislead.  All pages are made up."""

import pytest

from barsmith.llm.main_text import main_text

LONG = "This part is long, and it has stops. It goes on, as articles do. It ends, at last."
ARTICLE = "\n".join(["Title", LONG, "Short one", LONG])
BODY = f"<h1>Title</h1><p>{LONG}</p><p>Short one</p><p>{LONG}</p>"
AROUND = '<nav><a href="/">Home</a></nav>{}<footer>All rights, as ever.</footer>'
COMMENTS = f'<div id="comments"><article class="comment"><p>{LONG} I agree, really.</p></article></div>'


@pytest.mark.parametrize("page", [
    f'<div class="page no-sidebar">{BODY}</div>',
    f'<form action="/page.aspx" id="form1">{BODY}</form>',
    f'<form><div class="layout with-ads"><article>{BODY}</article></div></form>',
    f'<svg-icon name="x"></svg-icon><article>{BODY}</article>',
    f'<article>{BODY.replace("<p>", """<p title="the hidden truth">""")}</article>',
    f'<div class="content"><div class="post-header"><h1>Title</h1></div>{BODY[14:]}</div>',
    f'<div class="content">{BODY}</div>{COMMENTS * 8}',
    f'<div class="page no-sidebar"><article>{BODY}</article>{COMMENTS * 8}</div>',
    f'<div class="content">{BODY}<div class="share-buttons">Tell a friend</div></div>',
    f'<article>{BODY}<p hidden>{LONG}</p><p style="display: none">{LONG}</p></article>',
    f'<article>{BODY}<form><p>Subscribe, please.</p></form></article><div class="sidebar"><p>{LONG}</p></div>',
], ids=["wrapper", "form", "form_around_article", "custom_tag", "attribute_value", "post_header", "long_comments",
        "wrapped_comments", "share", "hidden", "side_matter"])
def test_the_article_is_all_that_is_left(page):
    assert main_text(f"<html><body>{AROUND.format(page)}</body></html>") == ARTICLE


def test_a_page_without_headline_in_a_misnamed_part():
    assert main_text(f'<div class="promo"><p>{LONG}</p><p>{LONG}</p></div>') == f"{LONG}\n{LONG}"
