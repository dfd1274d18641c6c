"""Tests for wrapper inference and article extraction. The small sites are synthetic."""

from __future__ import annotations

import re
from functools import reduce
from html import unescape
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from reelhouse.llm.extraction import extract_articles, infer_wrappers
from reelhouse.llm.markup import parse_page
from reelhouse.llm.queries import article_texts
from reelhouse.llm.wrappers import build_page_expression, generalise
from tests.llm.corpus import (
    assert_same_multiset,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

MENU = "<ul><li><a href=/>Home</a><li><a href='/a>b'>{noise}</a></ul>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>{{title}}</h1><p>By {{noise}}"
        "</header>{body}<div class='ad-7'>{noise}</div><form><p>{noise}<button>Go</button></form></article>"
        "<section id=comments><article><p>{noise} {noise}</article></section></main><aside>{noise}</aside><footer>c"
    ),
    "named": (
        "<div class=cookieNotice>{noise}</div><div class='page with-sidebar'><div class=sidebar><p>{noise}</div>"
        "<div class=post><h1>{title}</h1>{body}</div><div class=comment-list><p>{body}</div></div>"
    ),
    "bare": (
        f"<div class=x>{MENU}</div><div class=y><div class=z><h1>{{title}}</h1></div><div class=u>{{body}}"
        "<div class=k>Tell your friends.</div></div><div class=v>{noise}</div></div><p>The same small print."
    ),
    "tables": f"<table><tr><td class=l>{MENU}<td class=m><h1>{{title}}</h1>{{body}}<td class=r>{{noise}}</table>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def induce_wrapper_from_html(*html_pages: str) -> str:
    return str(
        reduce(
            generalise,
            (build_page_expression(parse_page(html)[0]) for html in html_pages),
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <B>b</b>c\n\t d<p>e<br>f", ["a bc d", "e f"]),
        (
            "<script>'</p><p>x'</script><!-- <p>y --><style>p{}</style>1 < 2 &amp;lt; &#x1F600;",
            ["1 < 2 &lt; 😀"],
        ),
        ('<div title="a>b">c</div></span></div>d<p class="cut', ["c", "d"]),
        ("<title>t</title>a<!-- never closed <p>b", ["a"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (
            f"<p class='&#{'1' * 5000};'>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 9};",
            ["\ufffd A \ufffd"],
        ),
        (
            "<my-card>a</my-card>b<p>by <user-name>c</user-name> today",
            ["a", "b", "by c today"],
        ),
    ],
    ids=[
        "inline",
        "unseen",
        "broken",
        "unclosed",
        "deep",
        "endless references",
        "custom elements",
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in parse_page(html)[1]] == blocks


def test_mismatches_become_optional_and_repeated_groups():
    assert (
        induce_wrapper_from_html("<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e<p>f")
        == "<h1>#text</>(<h2>#text</>)?(<p>#text</>)+"
    )
    entry = "<dt>word<dd>meaning"
    assert induce_wrapper_from_html(
        "<h1>a</h1>" + entry, "<h1>b</h1>" + entry * 3, "<h1>c</h1>"
    ) == ("<h1>#text</>(<dt>#text</><dd>#text</>)*")


def test_trailing_slash_in_unquoted_attribute_does_not_close_element():
    assert (
        induce_wrapper_from_html("<form action=/search/>Find</form><div class='a'/>b")
        == "<form>#text</>#text"
    )


def test_collapses_many_distinct_repeated_groups():
    names = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    page = "".join(f"<p class={name}>a<p class={name}>b" for name in names)
    assert induce_wrapper_from_html(page) == "".join(
        f"(<p {name}>#text</>)+" for name in names
    )


@pytest.mark.parametrize("shapes_per_wrapper", [200, 8])
def test_removes_boilerplate_across_layouts(spark, shapes_per_wrapper):
    rng, rows, expected = Random(1), [], []
    block_templates = [
        "<p>{}</p>",
        "<p><i>{}</i></p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    for site, layout in LAYOUTS.items():
        for _ in range(30):
            title, *texts = (
                generate_text(rng, size) for size in [5, *[40] * rng.randint(2, 4)]
            )
            body = f"<p>{texts[0]}</p>" + "".join(
                rng.choice(block_templates).format(text) for text in texts[1:]
            )
            url = f"https://{site}.example.org/{len(rows)}"
            expected.append((len(rows), url, "\n".join([title, *texts])))
            rows.append(
                (
                    len(rows),
                    url,
                    layout.format(title=title, body=body, noise=generate_text(rng, 8)),
                )
            )
    assert_same_multiset(
        collect_tuples(extract_articles(pages(spark, rows), shapes_per_wrapper)),
        expected,
    )


def test_distinguishes_comments_of_any_length_from_chapters_without_class_hints(spark):
    sites = {
        "beside": (
            "<div class=a>{}</div><div class=b>{}</div>",
            "<div class=c><b>{}</b><p>{}<p>{}</div>",
        ),
        "listed": (
            "<main><div class=a>{}</div><ol>{}</ol></main>",
            "<li><h4>{}</h4><div>{} {}</div>",
        ),
        "declared": (
            "<article>{}</article><section>{}</section>",
            "<article><h5>{}</h5><p>{} {}</article>",
        ),
        "chapters": (
            "<main><div class=a>{}</div>{}</main>",
            "<div class=c><h2>{}</h2><p>{}<p>{}</div>",
        ),
        "interview": (
            "<article>{}{}</article>",
            "<div class=c><b>{}</b><p>{}<p>{}</div>",
        ),
    }
    rng, rows, expected = Random(2), [], []
    for site, (layout, part_template) in sites.items():
        is_content = site in ("chapters", "interview")
        for _ in range(20):
            title, *texts = (
                generate_text(rng, size) for size in [5, *[40] * rng.randint(2, 3)]
            )
            parts = [
                [generate_text(rng, size) for size in (2, 20, 20)]
                for _ in range(rng.randint(0, 2 if is_content else 12))
            ]
            html = layout.format(
                f"<h1>{title}</h1><p>{'<p>'.join(texts)}",
                "".join(part_template.format(*p) for p in parts),
            )
            expected.append(
                (
                    len(rows),
                    "\n".join(
                        [
                            title,
                            *texts,
                            *(text for p in parts for text in p if is_content),
                        ]
                    ),
                )
            )
            rows.append((len(rows), f"https://{site}.example.org/", html))
    assert_same_multiset(
        collect_tuples(extract_articles(pages(spark, rows)), "page_id", "text"),
        expected,
    )


def test_duplicate_articles_are_not_classified_as_boilerplate(spark):
    rng, cases = Random(3), []
    layout = "{}<article><h1>{}</h1><p>{}<p>{}</p>{}<div class=k>Tell your friends.</div></article>"
    prefixes_by_site = {
        "exact": [""] * 5,
        "framed": ["<nav>a</nav>", "<nav>b</nav>", "<aside>c</aside>", "<div>d</div>"],
    }
    for site, prefixes in prefixes_by_site.items():
        for _ in range(4):
            texts = [generate_text(rng, 20) for _ in range(3)]
            cases.append((site, layout.format("", *texts, ""), texts))
        texts = [generate_text(rng, 20) for _ in range(6)]
        extra_blocks = "<ul><li>{}</ul><p>{}<blockquote>{}</blockquote>".format(
            *texts[3:]
        )
        cases += [
            (site, layout.format(prefix, *texts[:3], extra_blocks), texts)
            for prefix in prefixes
        ]
    rows = [
        (i, f"https://{site}.example.org/{i}", html)
        for i, (site, html, _) in enumerate(cases)
    ]
    expected = [(i, "\n".join(texts)) for i, (*_, texts) in enumerate(cases)]
    assert_same_multiset(
        collect_tuples(extract_articles(pages(spark, rows)), "page_id", "text"),
        expected,
    )


@pytest.mark.parametrize("shapes_per_wrapper", [1000, 200, 1])
def test_slots_are_classified_per_host_regardless_of_shape_partitioning(
    spark, shapes_per_wrapper
):
    rng, rows, expected = Random(4), [], []
    for i, letters in enumerate(product(ascii_lowercase[:21], repeat=2)):
        texts = [generate_text(rng, 30) for _ in range(4)]
        body = "<h1>{}</h1><p>{}<p>{}<p class=x{name}>{}</p>".format(
            *texts, name="".join(letters)
        )
        if i < 3:
            body += "<div class=k>Tell your friends.</div>"
        elif i < 8:
            body += (
                f"<div class=l>{'<a href=/>' * (i > 3)}{generate_text(rng, 10)}</div>"
            )
        comments = "".join(
            f"<li><h4>{generate_text(rng, 2)}</h4><div>{generate_text(rng, 200)}</div>"
            for _ in range(2 - i)
        )
        rows.append(
            (
                i,
                f"https://large.example.org/{i}",
                f"<main><div class=a>{body}</div><ol>{comments}</ol></main>",
            )
        )
        expected.append((i, "\n".join(texts)))
    assert_same_multiset(
        collect_tuples(
            extract_articles(pages(spark, rows), shapes_per_wrapper), "page_id", "text"
        ),
        expected,
    )


def test_removes_boilerplate_at_any_nesting_depth(spark):
    rng, rows, expected = Random(5), [], []
    for (site, layout), depth, _ in product(LAYOUTS.items(), (59, 70, 3000), range(3)):
        title, *texts = (generate_text(rng, size) for size in (5, 40, 40))
        html = "<div>" * depth + layout.format(
            title=title,
            body="<p>{}<p>{}</p>".format(*texts),
            noise=generate_text(rng, 8),
        )
        expected.append((len(rows), "\n".join([title, *texts])))
        rows.append((len(rows), f"https://{site}.example.org/", html))
    assert_same_multiset(
        collect_tuples(extract_articles(pages(spark, rows)), "page_id", "text"),
        expected,
    )


def test_deeply_nested_elements_are_closed_collapsed_and_aligned():
    nested = "<div>" * 3000 + "{}" + "</div>" * 3000
    assert induce_wrapper_from_html(
        nested.format("<p>a") * 2, nested.format("<h1>b</h1><p>c")
    ) == ("(" + "<div>" * 3000 + "(<h1>#text</>)?<p>#text</>" + "</>" * 3000 + ")+")


def test_extraction_handles_edge_case_pages(spark):
    lines = [f"line {i}" for i in range(20_000)]
    cases = [
        (1, "http://a.example.org", None, ""),
        (2, "http://a.example.org", "", ""),
        (3, "http://a.example.org", "<nav>only a menu</nav>", ""),
        (None, None, "bare text", "bare text"),
        (4, "no url at all", "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        *[
            (
                5,
                "http://copies.example.org",
                "<nav>menu</nav><h1>One</h1><p>story",
                "One\nstory",
            )
        ]
        * 5,
    ]
    articles_df = extract_articles(pages(spark, [case[:3] for case in cases]))
    assert_same_multiset(
        collect_tuples(articles_df),
        ((page_id, url, text) for page_id, url, _, text in cases),
    )
    assert collect_tuples(extract_articles(pages(spark, []))) == []


def test_infers_one_wrapper_per_normalised_host(spark):
    rows = [
        (1, "HTTP://Site.example.org:80/a", "<p>a"),
        (2, "https://me@site.example.org?b", "<p>b<p>c"),
    ]
    actual = collect_tuples(infer_wrappers(pages(spark, rows)), "host", "wrapper")
    assert_same_multiset(
        actual, [("site.example.org", "(<p>#text</>)+"), ("site.example.org", None)]
    )


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    def build_expected_row(page_id: int, url: str, html: str) -> tuple:
        article = re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        return page_id, url, text, len(text)

    rows = read_parquet_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_same_multiset(
        collect_tuples(article_texts(spark, sample_dir)),
        (build_expected_row(*row) for row in rows),
    )
