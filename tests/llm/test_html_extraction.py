"""Tests for HTML main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from collections import Counter

import pytest

from feelift.llm import queries
from feelift.llm.html_extraction import extract_main_text
from feelift.llm.html_scoring import score_page
from tests.llm.corpus import to_sorted_tuples, prose

BODY_TEXT = prose(1, 60)


def pages(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.selectExpr("*", "'other' AS text", "'other' AS host", "'other' AS vote")


def extract_selected_blocks(source: str) -> list[str]:
    page = score_page(source)
    ranges = [
        (start, end)
        for path_id, start, end, *_ in page["containers"]
        if path_id == page["vote"][0]
    ]
    return [block for start, end in ranges for block in page["blocks"][start:end]]


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a &amp;\n\tb&nbsp;&#x41;&lt;c&gt; </p><p> </p><p>w<b>ho</b>le<br>line",
            ["a & b A<c>", "whole line"],
        ),
        (
            "<title>t</title><style>p{}</style><script>s='</p>x'</script><!-- <p>no</p> --><p>yes",
            ["yes"],
        ),
        (
            "<article><p><b>one<p>two</b> too<ul><li>x<li class=ad>no<li>y</ul>end",
            ["one", "two too", "x", "y", "end"],
        ),
        (
            "<p>a <span class=sponsored>no</span><button>no</button>b<p hidden>no<p style='display: none'>no",
            ["a b"],
        ),
        ("no markup at all", ["no markup at all"]),
        (
            f"</div></p><table><tr><td><a href=/>Home</a><td>{BODY_TEXT}</table>",
            [BODY_TEXT],
        ),
        (
            f"<ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul><p><a href=/>Link</a><p>{BODY_TEXT}",
            ["Link", BODY_TEXT],
        ),
        (
            f"<div class=k>{BODY_TEXT}</div><div>Imprint</div><div class=k>The end</div>",
            [BODY_TEXT, "The end"],
        ),
        (
            f"<div class=post><header><h1>Title</h1>Today</header><div class=text>{BODY_TEXT}</div></div>",
            ["Title", BODY_TEXT],
        ),
        (
            f"<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieNotice>{BODY_TEXT}</div><main><article><header>"
            f"<h1>Title</h1><p>By someone</p></header><section><p>{BODY_TEXT}</section><div class='ad-slot'>Buy</div>"
            f"<section><p>More</section><form>Sign up</form><div id=comments><article>{BODY_TEXT * 9}</article></div>"
            f"</article><aside>{BODY_TEXT}</aside></main><div role=contentinfo>{BODY_TEXT}</div>",
            ["Title", BODY_TEXT, "More"],
        ),
        (
            f"<form><div class='page has-sidebar'><h1>Title</h1><p>{BODY_TEXT}</p></div></form>",
            ["Title", BODY_TEXT],
        ),
        (
            f"<div class=x><h1>Title</h1><div class=entry><p>{BODY_TEXT}</div></div><div>Imprint</div>",
            ["Title", BODY_TEXT],
        ),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids=range(13),
)
def test_selects_main_content_of_single_page(source, expected):
    assert extract_selected_blocks(source) == expected


def test_dom_paths_ignore_page_specific_numbers_and_state_classes():
    template = "<body class=home><div class='wrap css-{}'><article class='{} post post-{}'><p>text"
    first, second = (
        score_page(template.format(*args))["vote"]
        for args in [("1x9f", "tag-a", 7), ("q0z", "", 81)]
    )
    assert first == second and first[1] == "body > div.css-*.wrap > article.post.post-*"


def test_host_consensus_overrides_page_vote_when_teasers_outscore_article(spark):
    def build_page(page_id: int, num_words: int) -> str:
        return f"<div class='k k{page_id}'><p>{prose(page_id, num_words)}</div><div class=z><p>{prose(99, 40)}</div>"

    rows = [
        (page_id, f"https://a.example/{page_id}", build_page(page_id, 200))
        for page_id in range(5)
    ]
    rows += [
        (5, "HTTP://user@A.example:80?x", build_page(5, 3)),
        (6, "https://b.example/", build_page(5, 3)),
    ]
    rows += [(7, "https://a.example/other", "<main><p>another template</main>")]
    actual = {
        row.page_id: (row.text, row.by_consensus)
        for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert actual[0] == (prose(0, 200), True) and actual[5] == (prose(5, 3), True)
    assert actual[6] == (prose(99, 40), False) and actual[7] == (
        "another template",
        False,
    )


def test_merges_classless_sibling_sections_and_drops_host_boilerplate(spark):
    def build_page(sections: list[str]) -> str:
        return (
            "<div>"
            + "".join(f"<section><p>{section}</section>" for section in sections)
            + "</div>"
        )

    articles = [[prose(seed, 300), prose(seed + 10, 12)] for seed in range(4)]
    articles += [[prose(seed, 50) for seed in (20, 21, 22)]]
    rows = [
        ("https://a.example/", build_page(["<a href=/>Home</a>", *sections, "Imprint"]))
        for sections in articles
    ]
    rows += [
        (url, build_page(articles[0]))
        for url in ("https://copies.example/1", "https://copies.example/2", None)
    ]
    actual = sorted(
        extract_main_text(
            pages(spark, [(page_id, *row) for page_id, row in enumerate(rows)])
        ).collect()
    )
    assert {row.path for row in actual} == {"body > div > section"}
    assert [row.text.split("\n\n") for row in actual] == articles + 3 * articles[:1]


def test_keeps_content_with_boilerplate_like_names_and_drops_comments(spark):
    other_text = prose(2, 30)
    cases = {
        f'<div class="layout sidebar-right"><article><h2>T</h2><p>{BODY_TEXT}</article><aside>{other_text}': [
            "T",
            BODY_TEXT,
        ],
        f'<div class="layout sidebar-right"><h2>T</h2><p>{BODY_TEXT}</div><div>Imprint</div>': [
            "T",
            BODY_TEXT,
        ],
        f"<div class=content-sidebar-wrap><div class=entry><p>{BODY_TEXT}</div><div class=sidebar>{other_text}": [
            BODY_TEXT
        ],
        f'<h1>T</h1><article class="post comments-open"><p>{BODY_TEXT}': [BODY_TEXT],
        f'<article class="post sponsored"><p>{BODY_TEXT}<p class=ad>Buy</article><footer>{BODY_TEXT * 3}': [
            BODY_TEXT
        ],
        f'<article><h2 class="section-header">T</h2><p>{BODY_TEXT}<div class=comments-header><h3>2 comments</h3></div>'
        "<ol class=commentlist><li><header><h4>A reader</h4></header></ol>": [
            "T",
            BODY_TEXT,
        ],
        f"<form><article><p>{BODY_TEXT}</article></form>": [BODY_TEXT],
        f'<article><p>{BODY_TEXT}<section id="related-work">a</section><section id="binary-search">b</section>'
        '<section id="code-comments">c</section><div class="cookie-dough">d</div>': [
            BODY_TEXT,
            *"abcd",
        ],
        '<article><p>Price is <span class="share-price">42</span> euros': [
            "Price is 42 euros"
        ],
        '<article><pre>x = 1 <span class="comment"># one</span></pre>': ["x = 1 # one"],
        f"<article><p>{BODY_TEXT}<section><ul><li><a href=/>A source</a></ul></section>": [
            BODY_TEXT,
            "A source",
        ],
        f'<article><p>{BODY_TEXT}<ol class="commentlist"><li>{other_text}</ol><div class="author-comment">{other_text}</div>'
        f'<div id=disqus_thread>{other_text}</div><div class="acme-comments"><article>{BODY_TEXT * 20}</article></div>': [
            BODY_TEXT
        ],
        f'<article><p>{BODY_TEXT}<div class="related-reading">Also <a href=/>another story</a></div>': [
            BODY_TEXT
        ],
        f"<div><p>{BODY_TEXT}</div><div class=sidebar><div class=text>{BODY_TEXT} {other_text}</div></div>": [
            BODY_TEXT
        ],
        f"<article></article><div class=ad>{other_text}</div><div class=sidebar><div>{other_text}</div></div>": [
            ""
        ],
    }
    result_df = extract_main_text(
        pages(spark, [(page_id, None, source) for page_id, source in enumerate(cases)])
    )
    assert [row.text.split("\n\n") for row in sorted(result_df.collect())] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "beside", ["<a href=/next>Read next</a>", "Read next, if you have the time"]
)
def test_page_prefers_own_consensus_path_and_skips_link_only_containers(spark, beside):
    rows = [
        (page_id, "//a.example", f"<div class=story><p>{prose(page_id, 50)}</div>")
        for page_id in range(6)
    ]
    rows += [
        (
            n,
            "//a.example",
            f"<article>{prose(n, 50)}</article><div class=story>{beside}",
        )
        for n in range(6, 10)
    ]
    rows += [
        (
            10,
            "//a.example",
            f"<main>{prose(10, 50)}</main><div class=story><a href=/>Read next</a>",
        )
    ]
    actual = sorted(
        extract_main_text(pages(spark, rows))
        .select("page_id", "text", "by_consensus")
        .collect()
    )
    assert actual == [
        (page_id, prose(page_id, 50), page_id < 10) for page_id in range(11)
    ]


def test_drops_suspected_boilerplate_only_if_repeated_within_host(spark):
    template = "<article><p>{}<div class=newsletter-plea>Join us</div><p>The end<div id=related-work>{}</div></article>"
    rows = [
        (page_id, "//a.example", template.format(prose(page_id, 40), page_id))
        for page_id in range(4)
    ]
    actual = [
        row.text.split("\n\n")
        for row in sorted(extract_main_text(pages(spark, rows)).collect())
    ]
    assert actual == [
        [prose(page_id, 40), "The end", str(page_id)] for page_id in range(4)
    ]


def test_consensus_matches_reference_on_multi_template_hosts(spark):
    rng, rows, expected = random.Random(4), [], []
    for host in range(25):
        templates = [
            rng.sample("abcde", rng.randint(1, 3)) for _ in range(rng.randint(1, 4))
        ]
        host_pages = []
        for _ in range(rng.randint(1, 30)):
            class_names = rng.choice(templates)
            best = class_names[0] if rng.random() < 0.8 else rng.choice(class_names)
            host_pages.append(
                (
                    best,
                    {
                        name: prose(rng.random(), 90 if name == best else 4)
                        for name in class_names
                    },
                )
            )
        votes, page_counts = Counter(best for best, _ in host_pages), Counter(
            name for _, texts in host_pages for name in texts
        )
        winners = [
            name
            for name, count in votes.items()
            if count >= max(2, 0.1 * len(host_pages), page_counts[name] / 2)
        ]
        for best, texts in host_pages:
            candidates = [name for name in winners if name in texts]
            selected = min(
                candidates,
                key=lambda name: (name != best, -votes[name], name),
                default=best,
            )
            source = "".join(
                f"<div class={name}><p>{text}</div>" for name, text in texts.items()
            )
            expected.append(
                (len(rows), texts[selected], bool(candidates), selected != best)
            )
            rows.append((len(rows), f"https://host{host}.example/", source))
    actual = sorted(
        extract_main_text(pages(spark, rows))
        .select("page_id", "text", "by_consensus")
        .collect()
    )
    assert (
        actual == [row[:3] for row in expected]
        and sum(overridden for *_, overridden in expected) > 10
    )


def test_handles_edge_cases_long_page_and_empty_input(spark):
    paragraphs = [prose(seed, 20) for seed in range(10_000)]
    rows = [
        (1, None, "<p>a"),
        (2, "no host", "<p>b"),
        (None, "http://h/", None),
        (3, "http://h/", ""),
    ]
    rows += [
        (4, "http://h/", "<nav>only a menu</nav>"),
        (5, "http://h/", "<p>c"),
        (5, "http://h/", "<p>c"),
    ]
    rows += [(6, "http://h/", "<p>".join(paragraphs))]
    expected = ["a", "b", "", "", "", "c", "c", "\n\n".join(paragraphs)]
    actual = (
        extract_main_text(pages(spark, rows)).select("page_id", "url", "text").collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row[:2], text) for row, text in zip(rows, expected)
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_main_texts_query_on_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, source in queries.read_table(
        spark, sample_dir, "pages"
    ).collect():
        parts = re.split(
            r"</?(?:p|h1)>", source.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<b>|<br>", "", part)).split())
            for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert sorted(
        row[:4] for row in queries.main_texts(spark, sample_dir).collect()
    ) == sorted(expected)
