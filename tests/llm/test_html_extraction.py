from spokehouse.llm import tables
from spokehouse.llm.html_extraction import extract_main_text, detect_site_templates
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

# Synthetic pages, some deliberately malformed, mapped to their expected main text.
HTML_CASES = {
    "<p>one\n  two&nbsp;&amp; <b>th</b>ree&#33;<p> &lt;four&gt; <br>five": "one two & three!\n<four>\nfive",
    '<title>t</title><script>let p="</p><p>no";</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes': "yes",
    "<header>no</header><nav>no</nav><div>yes</div><aside>no</aside><form>no</form><footer>no": "yes",
    "<div>no</div><article><header><h1>head</h1>by no one</header><p>body<div class='ad-slot'>no</div></article>": (
        "head\nbody"
    ),
    "<main><p>yes<section id=userComments><article><h1>no</h1>no</article></section></main>": "yes",
    "<body class='has-sidebar'><form><div class='with-menu'><main>yes</main></div></form>": "yes",
    "<ul><li><a href=/a>no</a><li><a href=/b/>no</a></ul><p>yes, with <a href=/c>a link</a> in it": (
        "yes, with a link in it"
    ),
    "<p>a <span class=ad><span>no</span>no</span>b<button>no</button><p hidden>no<p style='display: none'>no": "a b",
    "<table><tr><td>a<td>b<tr><td>c</table></div></b>1 < 2 <p": "a\nb\nc\n1 < 2",
    "<div>" * 5000 + "deep&#" + "9" * 5000: "deep�",
    "<article class='tag-social has-comments'><h2 class=section-header>head</h2><p class=overflow-hidden>yes": (
        "head\nyes"
    ),
    "<main><div class=ad>no</div><p>yes</main>": "yes",
    "<div class=q7>no</div><div class=z3><h1>head</h1><p>most of the text</div><div class=k1>no</div>": (
        "head\nmost of the text"
    ),
    "<nav>only furniture</nav>": "",
    "": "",
    None: "",
}


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


def extract_page_texts(spark, rows):
    return dict(
        extract_main_text(pages(spark, rows)).select("page_id", "text").collect()
    )


def test_extracts_main_text_using_markup_only(spark):
    rows = [(page_id, None, html) for page_id, html in enumerate(HTML_CASES)]
    assert extract_page_texts(spark, rows) == dict(enumerate(HTML_CASES.values()))


def make_non_semantic_page(page_id, extra_html=""):
    """Build a page with no semantic markup to distinguish the site template from the content."""
    header = f"<div class=x1 data-page={page_id}><p>Welcome to the site</p><p>Opening hours</p></div>"
    return f"{header}<div class=x2><p>{generate_text(page_id, 30)}</p>{extra_html}</div><div class=x3>All rights reserved</div>"


def test_removes_repeated_subtrees_per_host(strained, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    urls = [
        "https://a.example/1",
        "http://WWW.A.example:80/2",
        "//user@a.example?3",
        "https://a.example#4",
    ]
    urls += ["https://b.example/1", "https://b.example/2", *[None, "not a URL"] * 4]
    texts = extract_page_texts(
        strained,
        [
            (page_id, url, make_non_semantic_page(page_id))
            for page_id, url in enumerate(urls)
        ],
    )
    for page_id in range(len(urls)):
        full_text = f"Welcome to the site\nOpening hours\n{generate_text(page_id, 30)}\nAll rights reserved"
        assert texts[page_id] == (
            generate_text(page_id, 30) if page_id < 4 else full_text
        )


def test_duplicate_pages_and_quoted_boilerplate_are_not_treated_as_templates(spark):
    html_pages = [
        make_non_semantic_page(n, "<p>All rights reserved</p>" if n < 4 else "")
        for n in range(10)
    ]
    texts = extract_page_texts(
        spark,
        [
            (n, "https://a.example/", html)
            for n, html in enumerate(html_pages + html_pages[-1:] * 30)
        ],
    )
    assert texts[0] == f"{generate_text(0, 30)}\nAll rights reserved"
    assert texts[39] == generate_text(9, 30)


def test_removes_article_subtrees_only_when_on_nearly_every_page(spark):
    def make_page(page_id):
        return f"<article><p>{generate_text(page_id, 20)}{'<p>A saying' * (page_id < 7)}<div>Follow us</div></article>"

    texts = extract_page_texts(
        spark,
        [(page_id, "https://a.example/", make_page(page_id)) for page_id in range(10)],
    )
    assert (texts[0], texts[9]) == (
        f"{generate_text(0, 20)}\nA saying",
        generate_text(9, 20),
    )


def test_handles_null_ids_duplicate_rows_and_long_pages(spark):
    lines = [f"line {n}" for n in range(30_000)]
    rows = [
        (None, "", "<p>a"),
        (1, "http://a.example", "<p>b"),
        (1, "http://a.example", "<p>b"),
    ]
    rows.append((2, "http://a.example", "<p>".join(lines)))
    result_df = extract_main_text(pages(spark, rows)).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        [(None, "a"), (1, "b"), (1, "b"), (2, "\n".join(lines))]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        detect_site_templates(pages(spark, [])).collect()
        == extract_main_text(pages(spark, [])).collect()
        == []
    )
