"""Test per-site wrapper induction and article extraction. The pages defined here are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellcast.llm import queries
from cellcast.llm.extraction import ArticleExtractor, extract_articles, infer_wrappers
from cellcast.llm.html_tokens import TEXT, parse_page
from cellcast.llm.wrappers import Wrapper
from cellcast.runtime import create_local_df
from tests.llm.support import normalize_row_order, read_rows, with_conflicting_columns

TOKENS = "<p> </p> <div> </div> <h2> <ul> <li> <br> x y".split()
LAYOUTS = {
    "semantic": "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
    "<p>{noise}</p></header>{body}<div class='ad-slot'>{noise}</div><footer>{noise}</footer></article>"
    "<section id=comments>{comments}</section></main><aside><p>{noise}</aside><form>{noise}</form>",
    "named": "<form><div class='page sidebar-left'><div id=menu>{menu}</div><div class='post post-{number}'>"
    "<h1>{title}</h1><div class=text>{body}</div></div><div class=commentList>{comments}</div></div></form>",
    "obscure": "<div class=k>We use cookies, as every page of this site will tell you at some length.</div>"
    "<div class=m>{menu}</div><div class=w><div class=q><h1>{title}</h1>{body}<p>Thanks for reading.</p>"
    "<ul>{menu}</ul></div><div class=s><p>{noise}</p></div><div class=z>{comments}</div></div>",
    "bare": "<div>{menu}</div><h1>{title}</h1><div>{body}</div><div>{noise}</div><div>{menu}</div>",
    "numbered": "<div class=b1><p>{noise}</p></div><div class=b2><p>{title}</p>{body}</div><div class=b3>{noise}</div>",
    "grid": "<div class=row><div class=col>{menu}</div></div><div class=row><div class=col-8><h1>{title}</h1>{body}"
    "</div><div class=col-4><p>{noise}</p></div></div>",
    "discussed": "<article><h1>{title}</h1><div>{body}</div><div class=x><h3>Readers</h3>{comments}</div></article>",
    "alike": "<div><p>{noise}</p></div><div><p>{title}</p>{body}</div><div><p>{noise}</p></div>",
    "nested": "<div><div><p>{noise}</p></div></div><div><div><p>{title}</p>{body}</div><div><p>{noise}</p></div></div>",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{noise}<tr><td>All rights reserved</table>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def build_wrapper(*sources):
    return reduce(
        Wrapper.absorb, (Wrapper.of(parse_page(source)) for source in sources)
    )


def pruned(wrapper):
    return wrapper.pruned(
        {path for path, count in wrapper.path_pages().items() if count == 1}
    )


def generate_synthetic_site(layout, num_pages):
    rng = random.Random(layout)

    def generate_words(num_words):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    for page_number in range(num_pages):
        title, body = generate_words(4), (
            [generate_words(40) for _ in range(rng.randint(2, 6))]
            if page_number
            else ["Short."]
        )
        page = LAYOUTS[layout].format(
            number=page_number,
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in body),
            menu="".join(
                f"<li><a href='/{i}'>{generate_words(2)}</a></li>"
                for i in range(rng.randint(2, 5))
            ),
            noise=generate_words(12),
            comments="".join(
                f"<div><p>{generate_words(25)}</p></div>"
                for _ in range(rng.randint(0, 8))
            ),
        )
        yield f"<html><body>{page}</body></html>", "\n".join([title, *body])


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    lists = ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f", "<dt>g<dd>h"]
    sources = [
        f"<h1>Books</h1><h2>By {i}</h2>{'<p>new' * (i == 1)}<dl>{items}</dl>"
        for i, items in enumerate(lists)
    ]
    expected = "<html><h1>#fixed</><h2>#text</>(<p>#text</>)?<dl>((<dt>#text</>)?(<dd>#text</>)?)+</></>"
    assert Wrapper.from_json(build_wrapper(*sources).to_json()).expression() == expected


@settings(max_examples=200)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=9), min_size=1))
def test_wrapper_matches_all_training_pages(token_lists):
    def serialise(element):
        return (
            TEXT
            if element.text
            else f"<{element.key}>{''.join(map(serialise, element.children))}</>"
        )

    sources = ["".join(tokens) for tokens in token_lists]
    expression = build_wrapper(*sources).expression().replace("#fixed", TEXT)
    assert all(
        re.fullmatch(expression, serialise(parse_page(source))) for source in sources
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text, 1 < 2", "plain text, 1 < 2"),
        (
            "<title>t</title><script>a='</p><p>no'</script><P>one <b>t</b>wo\n<!-- <p>no --><p>3",
            "one two\n3",
        ),
        (
            "<p title='a>b'>&lt;i&gt; &amp;amp; &#233;&#x41;&nbsp;x &am</p>",
            "<i> &amp; éA x &am",
        ),
        (
            "<p>a <span class=ad>buy <span>it</span> now</span>b<br>c</p><p hidden>no</p>",
            "a b\nc",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>small print</footer>",
            "",
        ),
        ("<article><section><p>a</section><section><p>b</section></article>", "a\nb"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; cut <a href='off", "\N{REPLACEMENT CHARACTER} cut"),
    ],
    ids=range(8),
)
def test_extracts_article_from_single_page(page, text):
    assert ArticleExtractor(build_wrapper(page)).article(page) == text


def test_removes_template_text_from_middle_of_long_article():
    articles = [
        [f"Paragraph {i} of story {article_id}." for i in range(size)]
        for article_id, size in enumerate([4] * 11 + [40])
    ]
    page_lines = [
        [*lines[: len(lines) // 2], "Advertisement", *lines[len(lines) // 2 :]]
        for lines in articles
    ]
    sources = [f"<article><p>{'<p>'.join(lines)}</article>" for lines in page_lines]
    extractor = ArticleExtractor(build_wrapper(*sources))
    assert [extractor.article(source).split("\n") for source in sources] == articles


@pytest.mark.parametrize("layout", ["alike", "nested"])
def test_similar_siblings_at_fixed_positions_are_separate_slots(layout):
    sources, articles = zip(*generate_synthetic_site(layout, 12), strict=True)
    for ordered_sources in (sources, sources[::-1]):
        assert (
            tuple(
                map(ArticleExtractor(build_wrapper(*ordered_sources)).article, sources)
            )
            == articles
        )


def test_positional_slots_are_preserved_despite_outlier_pages(spark):
    cases = [
        *generate_synthetic_site("alike", 12),
        *[("<body><div><p>About us</div><div><p>Write</div>", "About us\nWrite")] * 2,
    ]
    pages_df = pages(
        spark, [(i, "http://a.test", page) for i, (page, _) in enumerate(cases)]
    ).repartition(5)
    wrappers_df = infer_wrappers(pages_df)
    assert [
        row.text for row in sorted(extract_articles(pages_df, wrappers_df).collect())
    ] == [text for _, text in cases]
    body = Wrapper.from_json(wrappers_df.first().wrapper).children["body"]
    assert set(body.children) == {"div:p", "div:p 1/3", "div:p 2/3", "div:p 3/3"}


def test_near_duplicate_articles_keep_shared_paragraphs():
    articles = [
        [
            "The same start.",
            f"Version {i} of a text.",
            "The same middle.",
            "The same end.",
        ]
        for i in range(12)
    ]
    sources = ["".join(f"<div><p>{line}</div>" for line in lines) for lines in articles]
    extractor = ArticleExtractor(build_wrapper(*sources))
    assert [extractor.article(source).split("\n") for source in sources] == articles


def test_article_can_span_multiple_slots():
    articles = [
        [
            f"Part {part} of story {article_id} goes on for quite a while."
            for part in "ab"
        ]
        for article_id in range(12)
    ]
    page_lines = [[f"Note {i}", *lines, f"Tip {i}"] for i, lines in enumerate(articles)]
    sources = [
        "".join(f"<div><p>{line}</div>" for line in lines) for lines in page_lines
    ]
    extractor = ArticleExtractor(build_wrapper(*sources))
    assert [extractor.article(source).split("\n") for source in sources] == articles


@pytest.mark.parametrize("sizes", [[2] * 11 + [3], [2] * 3])
def test_keeps_all_siblings_when_count_varies_or_sample_is_small(sizes):
    articles = [
        [f"Line {i} of {article_id}{' and on' * 20 * i}" for i in range(size)]
        for article_id, size in enumerate(sizes)
    ]
    sources = ["".join(f"<div><p>{line}</div>" for line in lines) for lines in articles]
    extractor = ArticleExtractor(build_wrapper(*sources))
    assert [extractor.article(source).split("\n") for source in sources] == articles


@pytest.mark.parametrize("depth", [70, 2000])
@pytest.mark.parametrize("frame", ["<article>", "<body>"])
@pytest.mark.parametrize("paragraph", ["<div><p>{}</p>", "<div><div><p>{}</p></div>"])
def test_removes_boilerplate_and_keeps_content_at_any_depth(depth, frame, paragraph):
    lines = [f"Paragraph {i}" for i in range(depth)]
    boilerplate = "<nav>menu</nav><aside>tip</aside><div class=ad>buy</div><p hidden>no</p><footer>small print</footer>"
    page = f"{frame}{''.join(map(paragraph.format, lines))}{boilerplate}<p>The end"
    wrapper = Wrapper.from_json(pruned(build_wrapper(page, page)).to_json())
    assert ArticleExtractor(wrapper).article(page).split("\n") == [*lines, "The end"]


def test_pruned_wrapper_preserves_text():
    sources = [
        f"<article><p class={name}>Text {name}</p></article>" for name in "ghijklmnop"
    ]
    wrapper = pruned(build_wrapper(*sources))
    assert (
        wrapper.expression() == "<html><article></></>"
        and ArticleExtractor(wrapper).article(sources[0]) == "Text g"
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TOKENS, "<div>x</div>", "<div>long text</div>"]),
            max_size=9,
        ),
        min_size=1,
    )
)
def test_extraction_is_invariant_to_pruning_and_page_order(token_lists):
    sources = ["".join(tokens) for tokens in token_lists]
    full_extractor = ArticleExtractor(build_wrapper(*sources))
    pruned_extractor = ArticleExtractor(pruned(build_wrapper(*reversed(sources))))
    assert list(map(pruned_extractor.article, sources)) == list(
        map(full_extractor.article, sources)
    )


def test_extracts_articles_for_all_layouts_and_edge_cases(
    spark, long_text, as_if_large
):
    cases = [
        (f"https://{name}.test/{i}", *page)
        for name in LAYOUTS
        for i, page in enumerate(generate_synthetic_site(name, 12))
    ]
    cases += [
        (
            "http://copies.test/",
            "<div><h1>Same</h1><p>on every page</p></div>",
            "Same\non every page",
        )
    ] * 5
    cases += [
        (None, "<p>no address</p>", "no address"),
        ("::", None, ""),
        ("http://semantic.test", "", ""),
    ]
    cases += [
        (
            "http://long.test",
            f"<p>{html.escape(long_text)}",
            " ".join(long_text.split()),
        )
    ]
    rows = [(i, *case) for i, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[1]),
    ]
    pages_df = pages(spark, [row[:3] for row in rows]).repartition(5)
    actual = extract_articles(pages_df, infer_wrappers(pages_df)).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (i, url, text) for i, url, _, text in rows
    )


@pytest.mark.parametrize(("layouts", "width"), [(800, 0), (1, 2100)])
def test_infers_complete_wrapper_for_host_with_many_layouts_or_large_template(
    spark, layouts, width
):
    filler_html = "".join(f"<div class=c{i}></div>" for i in range(width))
    layout = (
        "<article class=l{0}><p>Story {1}</p><div>Subscribe today</div>{2}</article>"
    )
    rows = [
        (i, "http://large.test", layout.format(i // 3, i, filler_html))
        for i in range(3 * layouts)
    ]
    pages_df = pages(
        spark, [*rows, (-1, "http://small.test", "<p>Story -1")]
    ).repartition(5)
    actual = extract_articles(
        pages_df, infer_wrappers(pages_df), keep=["page_id"]
    ).collect()
    assert sorted(actual) == [(i, f"Story {i}") for i in range(-1, len(rows))]


def test_prunes_only_paths_unique_to_one_page(spark):
    rows = [
        (i, "http://a.test", f"<p class=own{i}>Text {i}<p class=pair{i // 2}>More {i}")
        for i in range(6)
    ]
    wrapper = Wrapper.from_json(
        infer_wrappers(pages(spark, rows).repartition(6)).first().wrapper
    )
    assert {key: child.pages for key, child in wrapper.children.items()} == {
        f"p.pair{i}": 2 for i in range(3)
    }


def test_handles_empty_pages_and_wrappers(spark):
    empty_wrappers_df = infer_wrappers(pages(spark, []))
    assert extract_articles(pages(spark, []), empty_wrappers_df).collect() == []
    assert (
        extract_articles(
            pages(spark, [(1, "http://new.test", "<p>text")]), empty_wrappers_df
        )
        .first()
        .text
        == "text"
    )


def test_job_extracts_article_from_every_sample_page(spark, medium_dir):
    def extract_expected_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (i, url, extract_expected_article(page))
        for i, url, page in read_rows(medium_dir, "pages", "page_id", "url", "html")
    ]
    actual = queries.page_articles(spark, medium_dir).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        (*row, len(row[2])) for row in expected
    )
