"""Tests for card and gallery extraction. All HTML is synthetic, and much of it is deliberately malformed."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from recordflow.operators.extraction import extract_cards, extract_gallery_urls
from recordflow.plans import pages
from recordflow.reports import crawl
from tests import one_by_one
from tests.odd_tables import card_html, gallery_html
from tests.support import assert_rows, table_rows, to_sorted_tuples, write_tables

CARD_HTML = '<div class="gallery-item-container" id="a">'
PRICE_TEMPLATE = '<span class="gallery-price-main"><a href="/x">{}</a></span>'
ICON_TEMPLATE = '<img data-original-title="{}">'
VALUE_TEMPLATE = '<span class="gallery-attr-item-value">{}</span>'
CARD_WITH_ICONS_HTML = CARD_HTML + '<div class="gallery-icons">'

# Each case is (page HTML, column to check, expected value for each card on the page).
EXTRACTION_CASES = {
    "one match": (CARD_HTML + PRICE_TEMPLATE.format(1), "price_text", ["1"]),
    "two matches": (CARD_HTML + PRICE_TEMPLATE.format(1) * 2, "price_text", [None]),
    "no match": (CARD_HTML, "price_present", [False]),
    "empty text": (CARD_HTML + PRICE_TEMPLATE.format(""), "price_present", [True]),
    "white space": (
        CARD_HTML + PRICE_TEMPLATE.format("\r\n 1&nbsp;\t<b>2</b><!-- x -->3 "),
        "price_text",
        ["1 23"],
    ),
    "entities": (
        CARD_HTML + PRICE_TEMPLATE.format("&#8370; &lt;5 &amp;amp; &copy 1 < 2"),
        "price_text",
        ["₲ <5 &amp; © 1 < 2"],
    ),
    "endless entity": (
        CARD_HTML + PRICE_TEMPLATE.format(f"&#{'9' * 5000};&#{'0' * 5000}65;"),
        "price_text",
        ["\ufffdA"],
    ),
    "comment": (
        f"{CARD_HTML}<!-- {PRICE_TEMPLATE.format(1)} --><!-->{PRICE_TEMPLATE.format(2)}",
        "price_text",
        ["2"],
    ),
    "script": (
        f"<SCRIPT>'{CARD_HTML}</scripts>'</script >{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "unclosed script": (f"{CARD_HTML}</div><script>{CARD_HTML}", "card_pos", [0]),
    "class must be equal": (
        CARD_HTML.replace("container", "container sponsored"),
        "card_pos",
        [],
    ),
    "no id": (
        '<div class="gallery-item-container">' + PRICE_TEMPLATE.format(1),
        "price_text",
        [None],
    ),
    "same id twice": (
        f"{CARD_HTML}{PRICE_TEMPLATE.format(1)}</div>" * 2,
        "price_text",
        [None, None],
    ),
    "other div with the id": (
        f'{CARD_HTML}</div><div id="a">{PRICE_TEMPLATE.format(1)}',
        "price_text",
        ["1"],
    ),
    "nested divs with the id": (
        f'{CARD_HTML}<div id="a">{PRICE_TEMPLATE.format(1)}',
        "price_text",
        ["1"],
    ),
    "outside the card": (
        f"{CARD_HTML}<p><span>note</div>{PRICE_TEMPLATE.format(1)}",
        "price_text",
        [None],
    ),
    "stray end tags": (
        f"<span>{CARD_HTML}</span></p></li>{PRICE_TEMPLATE.format(1)}",
        "price_text",
        ["1"],
    ),
    "slash closes nothing": (
        f"{CARD_HTML}<div/></div>{PRICE_TEMPLATE.format(1)}",
        "price_text",
        ["1"],
    ),
    "grandchild": (
        CARD_HTML + '<span class="gallery-price-main"><b><a>1</a>',
        "price_text",
        [None],
    ),
    "second link ends the first": (
        CARD_HTML + '<span class="gallery-price-main"><a>1<a>2',
        "price_present",
        [False],
    ),
    "case and quoting": (
        "<DIV note='a > b'\nCLASS=gallery-item-container ID = 7 id=8>",
        "listing_id",
        ["7"],
    ),
    "attribute untrimmed": (
        CARD_HTML + '<div class="gallery-title"><a title=" &quot;A ">',
        "title",
        [' "A '],
    ),
    "address": (
        CARD_HTML + PRICE_TEMPLATE.replace("/x", "?a&copy=1&region=2&amp;b"),
        "detail_url",
        ["?a&copy=1&region=2&b"],
    ),
    "tag in an attribute": (
        CARD_HTML + '<div class="gallery-title"><a title="<a><!--">',
        "title",
        ["<a><!--"],
    ),
    "one coordinate": (CARD_HTML + "<i></i><i data-lng=1 data-lat>", "lat_text", [""]),
    "cut in a tag": (
        CARD_HTML
        + PRICE_TEMPLATE.format(1)
        + '<span class="gallery-price-main"><a href="/>',
        "price_text",
        ["1"],
    ),
    "cut before a tag name": (
        CARD_HTML + '<span class="gallery-price-main"><a>12</',
        "price_text",
        ["12</"],
    ),
    "cut in a text": (
        CARD_HTML + '<span class="gallery-price-main"><a>12',
        "price_text",
        ["12"],
    ),
    "value past other icons": (
        CARD_WITH_ICONS_HTML
        + ICON_TEMPLATE.format("Bedrooms")
        + "<img>"
        + VALUE_TEMPLATE.format(2),
        "rooms_bed_text",
        ["2"],
    ),
    "first value only": (
        CARD_WITH_ICONS_HTML
        + ICON_TEMPLATE.format("Bedrooms")
        + VALUE_TEMPLATE.format(2)
        + VALUE_TEMPLATE.format(3),
        "rooms_bed_text",
        ["2"],
    ),
    "two icons, one value": (
        CARD_WITH_ICONS_HTML
        + ICON_TEMPLATE.format("Bedrooms") * 2
        + VALUE_TEMPLATE.format(2),
        "rooms_bed_text",
        ["2"],
    ),
    "two equal values": (
        CARD_WITH_ICONS_HTML
        + (ICON_TEMPLATE.format("Bedrooms") + VALUE_TEMPLATE.format(2)) * 2,
        "rooms_bed_text",
        [None],
    ),
    "value before icon": (
        CARD_WITH_ICONS_HTML
        + VALUE_TEMPLATE.format(2)
        + ICON_TEMPLATE.format("Bedrooms"),
        "rooms_bed_text",
        [None],
    ),
    "label case": (
        CARD_WITH_ICONS_HTML
        + ICON_TEMPLATE.format("bedrooms")
        + VALUE_TEMPLATE.format(2),
        "rooms_bed_text",
        [None],
    ),
    "empty title in a drawing": (
        f"<svg><title/><style/></svg>{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "empty title after a drawing": (
        f"<svg></svg><svg/><title/>{CARD_HTML}",
        "card_pos",
        [],
    ),
    "script after an unclosed drawing": (
        f"<svg><p><script>{CARD_HTML}</script>",
        "card_pos",
        [],
    ),
    "script in a script": (
        f"<script><!-- <script></script>{CARD_HTML} --></script>{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "script ends in its comment": (
        f"<script><!-- </script>{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "script after its comment": (
        f"<script><!--><script></script>{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "nested templates": (
        f"<template><template></template>{CARD_HTML}</template>{CARD_HTML}",
        "card_pos",
        [0],
    ),
    "text of a template": (
        CARD_HTML + PRICE_TEMPLATE.format("1<template></a>2</template>3"),
        "price_text",
        ["13"],
    ),
    "link ends within a block": (
        CARD_HTML + '<span class="gallery-price-main"><a>1<p>2</a>3</p>',
        "price_text",
        ["1"],
    ),
    "block within a link": (
        CARD_HTML + PRICE_TEMPLATE.format("1<p>2</p>3"),
        "price_text",
        ["123"],
    ),
    "bold ends within a block": (
        CARD_HTML + '<div class="gallery-title"><b><p></b></p><a title=t>',
        "title",
        ["t"],
    ),
    "bold ends within a field": (
        CARD_HTML + '<b><div class="card-trans-type">a</b>b</div>c',
        "deal_type",
        ["ab"],
    ),
    "stray table content": (
        CARD_HTML + '<div class="gallery-title"><table><tr><a title=t></a></table>',
        "title",
        ["t"],
    ),
    "link in a cell": (
        CARD_HTML + '<div class="gallery-title"><table><tr><td><a title=t>',
        "title",
        [None],
    ),
    "very deep": (
        CARD_HTML + "<div>" * 100_000 + PRICE_TEMPLATE.format(1),
        "price_text",
        ["1"],
    ),
    "null page": (None, "card_pos", []),
}


@pytest.fixture(scope="module")
def cards_by_page(spark):
    snapshots_df = spark.createDataFrame(
        [(name, case[0]) for name, case in EXTRACTION_CASES.items()],
        "name string, html string",
    )
    cards_by_name = defaultdict(list)
    for card in extract_cards(snapshots_df).orderBy("card_pos").collect():
        cards_by_name[card.name].append(card)
    return cards_by_name


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_card_extraction_rules(name, cards_by_page):
    _, column, expected = EXTRACTION_CASES[name]
    assert [card[column] for card in cards_by_page[name]] == expected


def test_gallery_preserves_order_duplicates_and_null_urls(spark):
    nested_html = f'<div class="sp-image-container">{gallery_html("a")}<IMG DATA-MEDIUM=b><p><img data-medium=c></div>'
    page_df = spark.createDataFrame(
        [(gallery_html(" x", None, " x") + nested_html + "<img data-medium=d>",)],
        "html string",
    )
    assert page_df.select(extract_gallery_urls(col("html"))).first()[0] == [
        " x",
        None,
        " x",
        "a",
        "b",
    ]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_cards_match_reference_parser(spark, folder):
    cards = one_by_one.cards(folder)
    fields_by_query = {
        pages.card_extract: one_by_one.CARD_COLUMNS,
        pages.card_icon_values: one_by_one.ICON_COLUMNS,
    }
    for query, fields in fields_by_query.items():
        columns = ["snapshot_id", "card_pos", "listing_id", *fields]
        assert_rows(
            query(spark, folder),
            [tuple(card[column] for column in columns) for card in cards],
        )


def test_galleries_match_reference_parser(spark, folder):
    expected = [
        (page["detail_id"], position, page["run_id"], page["url"], url)
        for page in table_rows(folder, "detail_pages")
        for position, url in enumerate(one_by_one.parse_gallery_urls(page["html"]))
    ]
    assert_rows(pages.gallery_extract(spark, folder), expected)


def test_page_coverage(spark, folder, at_scale):
    pages_with_cards = {
        (card["run_id"], card["page_no"]) for card in one_by_one.cards(folder)
    }
    page_counts_by_run = defaultdict(Counter)
    for page in table_rows(folder, "search_pages"):
        if page["page_no"] >= 1:
            page_counts_by_run[page["run_id"]][page["page_no"]] += 1
    expected = [
        (
            run_id,
            max(counts),
            len(counts),
            max(counts) - len(counts),
            next(
                (page_no for page_no in range(1, max(counts)) if page_no not in counts),
                None,
            ),
            sum(count > 1 for count in counts.values()),
            sum((run_id, page_no) not in pages_with_cards for page_no in counts),
        )
        for run_id, counts in page_counts_by_run.items()
    ]
    assert_rows(crawl.page_coverage(spark, folder), expected)


def test_extraction_health(spark, folder):
    cards, expected = one_by_one.cards(folder), []
    for field in {*one_by_one.CARD_COLUMNS, *one_by_one.ICON_COLUMNS} - {
        "detail_url",
        "price_present",
    }:
        non_null_counts = Counter(
            card["run_id"] for card in cards if card[field] is not None
        )
        for run_id, count in Counter(card["run_id"] for card in cards).items():
            alarm = (
                2 * non_null_counts[run_id] * len(cards)
                < non_null_counts.total() * count
            )
            expected.append(
                (
                    run_id,
                    field,
                    count,
                    non_null_counts[run_id],
                    non_null_counts[run_id] / count,
                    non_null_counts.total() / len(cards),
                    alarm,
                )
            )
    assert_rows(crawl.extraction_health(spark, folder), expected)


def test_alarm_requires_fill_rate_strictly_below_half_the_overall_rate(spark, tmp_path):
    priced_counts_by_run = {1: 4, 2: 3, 3: 1, 4: 0}
    snapshots = [
        {
            "run_id": run_id,
            "html": "".join(
                card_html(position, "1" if position < priced_count else None)
                for position in range(4)
            ),
        }
        for run_id, priced_count in priced_counts_by_run.items()
    ]
    health_df = crawl.extraction_health(
        spark, write_tables(tmp_path, search_pages=snapshots)
    )
    assert to_sorted_tuples(health_df.filter("alarm"), "run_id", "field_name") == [
        (4, "price_text")
    ]


def test_page_range_filter_is_half_open_and_pushed_down(spark, tmp_path):
    folder = write_tables(
        tmp_path, search_pages=[{"page_no": page_no} for page_no in range(5)]
    )
    scan_df = pages.page_range_scan(spark, folder, 1, 3)
    assert to_sorted_tuples(scan_df, "page_no") == [(1,), (2,)]
    assert (
        "LessThan(page_no,3)" in scan_df._jdf.queryExecution().executedPlan().toString()
    )
    assert pages.page_range_scan(spark, folder, 3, 3).isEmpty()
