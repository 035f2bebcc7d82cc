"""Extract the main text of web pages, detecting and removing each site's template.

The first pass hashes every subtree and counts how many of a host's pages contain it. The second pass removes recurring
subtrees. Frequency alone misses ads and comments that differ on every page, and all boilerplate on hosts with few
pages, so elements whose markup identifies them as boilerplate are removed too. Pages are parsed twice within their
partitions, and only hashes are aggregated.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    struct,
)
from xxhash import xxh3_64_intdigest

from spokehouse.llm.expressions import null_to_empty
from spokehouse.llm.page_outline import IGNORED_NAMES, Element, Outline
from spokehouse.llm.tables import materialize_for_join
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

# Tags and class/id/role keywords that identify boilerplate, followed by keywords that identify the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_NAMES = frozenset("comment comments reply replies discussion".split())
BOILERPLATE_NAMES = (IGNORED_NAMES | COMMENT_NAMES).union(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead topbar banner footer contentinfo
    copyright sidebar aside complementary widget related share social notice cookie cookies consent popup modal dialog
    newsletter subscribe signup login search adverts promo sponsor""".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WRAPPER_TAGS = frozenset("article div form section".split())

_PAGE_HASHES_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(pa.int64())})


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site template.

    The subtree must appear on at least ``min_pages`` and at least ``min_share`` of its host's distinct pages. Articles
    quote each other, so ``min_share_in_article`` applies instead where the markup identifies an article.
    """

    min_pages: int = 4
    min_share: float = 0.5
    min_share_in_article: float = 0.9


def detect_site_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the ``template`` of each ``host`` that has one: a map from subtree hash to share of pages containing it.

    Pages with the same main text count once, so duplicate articles are not mistaken for a template. Regardless of page
    count, a host's map has at most ``1 / min_share`` times as many subtrees as its average page.
    """

    @arrow_udf("struct<content: long, subtrees: array<long>>")
    def hash_pages(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_page_hashes(Outline(html.as_py())) for html in htmls],
            _PAGE_HASHES_TYPE,
        )

    valid_pages = pages.select(_extract_host().alias("host"), "html").where(
        "host != '' AND html != ''"
    )
    hashed = valid_pages.select("host", hash_pages("html").alias("page"))
    # Add a null sentinel subtree to every page so the same aggregation yields each host's page count.
    subtree = explode(concat("page.subtrees", array(lit(None)))).alias("subtree")
    grouped = hashed.select("host", "page.content", subtree).groupBy("host", "subtree")
    counts = materialize(
        grouped.agg(count_distinct("content").alias("pages")).where(
            col("pages") >= rule.min_pages
        )
    )
    host_totals = counts.where("subtree IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    shares = lookup_join(
        counts.where("subtree IS NOT NULL"), host_totals, "host", "inner"
    )
    shares = shares.withColumn("share", col("pages") / col("host_pages")).where(
        col("share") >= rule.min_share
    )
    template = map_from_entries(collect_list(struct("subtree", "share")))
    return shares.groupBy("host").agg(template.alias("template"))


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_template_blocks`` for every row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    The entire ``html`` is parsed, even if malformed. Null, empty or boilerplate-only HTML yields empty text. Pages
    whose URL is null or has no host get no site template and are extracted by markup alone. Null ids and duplicate rows
    are preserved, empty input returns no rows, and other columns are ignored.
    """
    df = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        _extract_host().alias("host"),
    )
    df = lookup_join(
        df, materialize_for_join(detect_site_templates(pages, rule)), "host"
    ).drop("host")
    schema = f"{df.select('page_id', 'url').schema.toDDL()}, text string, n_template_blocks long"
    return df.mapInArrow(partial(_extract_batches, rule), schema)


def _extract_host() -> Column:
    host = regexp_extract(
        null_to_empty("url"),
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)",
        1,
    )
    return regexp_replace(lower(host), r"^www\.", "")


def _compute_page_hashes(page: Outline) -> tuple[int, list[int]]:
    text = "\n".join(
        page.blocks[block] for block in sorted(_find_content_by_markup(page)[0])
    )
    return xxh3_64_intdigest(text.encode()) >> 1, [
        element.digest for element in page.elements
    ]


def _extract_batches(
    rule: TemplateRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, template_counts = [], []
        for html, template in zip(batch["html"], batch["template"]):
            page, shares = Outline(html.as_py()), dict(template.as_py() or ())
            content, has_container = _find_content_by_markup(page)
            min_share = rule.min_share_in_article if has_container else rule.min_share
            template_blocks = _block_indices(
                element
                for element in page.elements
                if shares.get(element.digest, 0) >= min_share
            )
            content = (
                content - template_blocks
                if has_container
                else _find_content_by_headline(page, content - template_blocks)
            )
            texts.append("\n".join(page.blocks[block] for block in sorted(content)))
            template_counts.append(len(template_blocks))
        with_text = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield with_text.append_column(
            "n_template_blocks", pa.array(template_counts, pa.int64())
        )


def _block_indices(elements: Iterable[Element]) -> set[int]:
    blocks, max_end = set(), 0
    for start, end in sorted((element.start, element.end) for element in elements):
        blocks.update(range(max(start, max_end), end))
        max_end = max(max_end, end)
    return blocks


def _text_length(page: Outline, blocks: Iterable[int]) -> int:
    return sum(len(page.blocks[block]) for block in blocks)


def _find_by_tag(page: Outline, tag: str) -> list[Element]:
    return [element for element in page.elements if element.tag == tag]


def _find_boilerplate(page: Outline) -> Iterator[Element]:
    """Yield elements whose markup identifies them as boilerplate, unless they wrap the article.

    Layout wrappers are often named after boilerplate they contain, and some sites wrap the whole page in a form.
    """
    # Check the first two h1 elements, since the first is often the site name.
    main_elements = _find_by_tag(page, "main")[:1]
    headlines = _find_by_tag(page, "h1")[:2]
    char_offsets = list(accumulate(map(len, page.blocks), initial=0))
    for element in page.elements:
        names = (
            element.names - {"header"} if element.tag in HEADING_TAGS else element.names
        )
        if element.tag in BOILERPLATE_TAGS or (
            names & BOILERPLATE_NAMES and element.tag != "main"
        ):
            has_most_text = (
                2 * (char_offsets[element.end] - char_offsets[element.start])
                > char_offsets[-1]
            )
            may_be_wrapper = (
                has_most_text
                and element.tag in WRAPPER_TAGS
                and not names & COMMENT_NAMES
            )
            if not any(
                map(
                    element.holds,
                    main_elements + headlines if may_be_wrapper else main_elements,
                )
            ):
                yield element


def _find_content_by_markup(page: Outline) -> tuple[set[int], bool]:
    """Return the content block indices based on markup, and whether an article container was found."""
    candidates = set(range(len(page.blocks))) - _block_indices(_find_boilerplate(page))
    prose = {block for block in candidates if not page.mostly_links[block]}
    named_containers = [
        element for element in page.elements if element.names & CONTENT_NAMES
    ]
    if 2 * _text_length(page, prose & _block_indices(named_containers)) <= _text_length(
        page, prose
    ):
        named_containers = []
    for containers, blocks in (
        (_find_by_tag(page, "article"), candidates),
        (_find_by_tag(page, "main"), prose),
        (named_containers, prose),
    ):
        sorted_blocks = sorted(blocks)
        non_empty = (
            element
            for element in containers
            if bisect_left(sorted_blocks, element.start)
            < bisect_left(sorted_blocks, element.end)
        )
        if container_blocks := _block_indices(non_empty):
            # Keep a headline that precedes the body text, even if it is inside the article's own header.
            first_block = min(container_blocks & blocks)
            return (
                container_blocks
                & (
                    blocks
                    | _block_indices(
                        h1 for h1 in _find_by_tag(page, "h1") if h1.start < first_block
                    )
                ),
                True,
            )
    return prose, False


def _find_content_by_headline(page: Outline, blocks: set[int]) -> set[int]:
    """Restrict ``blocks`` to the innermost element containing the headline and most of the text.

    This is the fallback for pages without an article container.
    """
    headline = next(
        (element for element in _find_by_tag(page, "h1") if element.start in blocks),
        None,
    )
    char_offsets = list(
        accumulate(
            (len(text) * (index in blocks) for index, text in enumerate(page.blocks)),
            initial=0,
        )
    )
    for element in page.elements if headline else ():
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[headline.end])
            > char_offsets[-1]
        )
        if element.holds(headline) and has_most_text:
            return blocks.intersection(range(element.start, element.end))
    return blocks
