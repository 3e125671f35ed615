"""Sequential pure-Python reference implementation of the ingest rules, used to validate the Spark jobs.

It shares no code with the library and parses pages with the standard library's HTML parser.
"""

import json
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from hashlib import sha1
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tests.support import table_rows

CARD_COLUMNS = "deal_type title property_type price_text price_present detail_url lat_text lng_text".split()
ICON_COLUMNS = (
    "rooms_total_text rooms_bed_text rooms_bath_text living_area_text".split()
)
_TRACKED_COLUMNS = "deal_type title property_type price currency rooms_total rooms_bed rooms_bath living_area".split()
_IMAGE_EXTENSIONS = ".jpg .jpeg .jpe .png .gif .bmp .tif .tiff .ico .svg .webp".split()


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("root")
        self.path = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in ("img", "br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def _element_matches(
    element: Element, tag: str, substring: str, attribute: str = "class"
) -> bool:
    return element.tag == tag and substring in element.get(attribute, "")


def _single_match(elements: list[Element], attribute: str | None = None) -> str | None:
    if len(set(elements)) != 1:
        return None
    return (
        elements[0].get(attribute)
        if attribute
        else " ".join("".join(elements[0].itertext()).split())
    )


def _parse_card(root: Element, listing_id: str | None) -> dict:
    containers = [
        div
        for div in root.iter("div")
        if listing_id is not None and div.get("id") == listing_id
    ]
    descendants = [
        element for container in containers for element in container.findall(".//*")
    ]

    def find_children(tag: str, substring: str, child_tag: str) -> list[Element]:
        return [
            element
            for parent in descendants
            if _element_matches(parent, tag, substring)
            for element in parent.findall(child_tag)
        ]

    def get_icon_value(label: str) -> str | None:
        spans = [
            [
                sibling
                for sibling in row[index:]
                if _element_matches(sibling, "span", "gallery-attr-item-value")
            ][:1]
            for row in descendants
            for index, image in enumerate(row)
            if _element_matches(row, "div", "gallery-icons")
            and _element_matches(image, "img", label, "data-original-title")
        ]
        return _single_match(sum(spans, []))

    price_links = find_children("span", "gallery-price-main", "a")
    markers = [
        marker
        for marker in descendants
        if marker.tag == "i" and {"data-lat", "data-lng"} & set(marker.attrib)
    ]
    return {
        "listing_id": listing_id,
        "deal_type": _single_match(
            [
                div
                for div in descendants
                if _element_matches(div, "div", "card-trans-type")
            ]
        ),
        "title": _single_match(find_children("div", "gallery-title", "a"), "title"),
        "property_type": _single_match(
            find_children("div", "gallery-transtype", "span")
        ),
        "price_text": _single_match(price_links),
        "price_present": len(set(price_links)) == 1,
        "detail_url": _single_match(price_links, "href"),
        "lat_text": _single_match(markers, "data-lat"),
        "lng_text": _single_match(markers, "data-lng"),
        **dict(
            zip(
                ICON_COLUMNS,
                map(
                    get_icon_value,
                    ["Total Rooms", "Bedrooms", "Bathrooms", "Living SqM"],
                ),
                strict=True,
            )
        ),
    }


def cards(data_dir: str) -> list[dict]:
    """Return every card with its page's columns, in observation order."""
    rows = []
    for page in table_rows(data_dir, "search_pages"):
        root = _HtmlTreeBuilder(page["html"]).root
        containers = root.findall(".//div[@class='gallery-item-container']")
        rows += [
            page | {"card_pos": index} | _parse_card(root, div.get("id"))
            for index, div in enumerate(containers)
        ]
    return sorted(
        rows,
        key=lambda card: (
            card["observed_at"],
            card["page_no"],
            card["snapshot_id"],
            card["card_pos"],
        ),
    )


def parse_gallery_urls(html: str | None) -> list[str | None]:
    containers = [
        div
        for div in _HtmlTreeBuilder(html).root.iter("div")
        if _element_matches(div, "div", "sp-image-container")
    ]
    return [
        image.get("data-medium") for div in containers for image in div.findall("img")
    ]


def _parse_number(text: str) -> Decimal:
    return Decimal(
        "".join(character for character in text if character in "0123456789.")
    )


def _round_half_up(number: Decimal, unit: str) -> Decimal:
    return number.quantize(Decimal(unit), ROUND_HALF_UP, Context(prec=500))


def _parse_point(card: dict) -> tuple[float, float] | None:
    try:
        point = float(card["lng_text"]), float(card["lat_text"])
    except (TypeError, ValueError):
        return None
    return point if all(map(math.isfinite, point)) else None


def _tracked_values(card: dict) -> list | None:
    """Return the tracked values (area unrounded), or ``None`` if they cannot be stored. Raise on fatal parse errors."""
    price = int(_round_half_up(_parse_number(card["price_text"] or ""), "1"))
    rooms = [
        None if card[column] is None else int(card[column].encode())
        for column in ICON_COLUMNS[:3]
    ]
    area = (
        None
        if card["living_area_text"] is None
        else _parse_number(card["living_area_text"])
    )
    in_range = price < 2**63 and all(-32768 <= (count or 0) <= 32767 for count in rooms)
    has_invalid_point = (
        card["lng_text"] is not None
        and card["lat_text"] is not None
        and not _parse_point(card)
    )
    if (
        not in_range
        or has_invalid_point
        or (area and _round_half_up(area, "0.0001") >= 10**8)
    ):
        return None
    currency = "USD" if set(card["price_text"]) & set("()?!USD.*$") else "PYG"
    return [
        card["deal_type"],
        card["title"],
        card["property_type"],
        price,
        currency,
        *rooms,
        area,
    ]


def _read_geocode_responses(data_dir: str) -> dict:
    responses_by_point = {}
    for response in sorted(
        table_rows(data_dir, "geocode_responses"), key=lambda row: row["response_id"]
    ):
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("properties"), dict):
            responses_by_point[response["lng"], response["lat"]] = body
    return responses_by_point


def _area_candidates(response: dict) -> list[tuple[str, tuple, str | None]]:
    get_property = response["properties"].get
    codes = get_property("dpto"), get_property("distrito"), get_property("barloc")
    candidates = [
        ("region_dim", codes[:1], get_property("dpto_desc")),
        ("district_dim", codes[:2], get_property("dist_desc")),
    ]
    if (response.get("geometry") or {}).get("type") == "MultiPolygon":
        candidates.append(("locality_dim", codes, get_property("barloc_desc")))
    return [candidate for candidate in candidates if None not in candidate[1]]


def ingest(data_dir: str) -> list[tuple[str, str, str | None]]:
    """Return the table name, row key and detail value of every row inserted by one 'site_crawl' run."""
    latest_versions = {}
    last_asset_no = {}
    known_assets = set()
    added_rows = []
    item_count = 0
    for row in sorted(
        table_rows(data_dir, "listing_version"), key=lambda row: row["version_no"]
    ):
        latest_versions[row["listing_id"]] = row["version_no"], [
            row[column] for column in _TRACKED_COLUMNS
        ]
    for row in sorted(
        table_rows(data_dir, "listing_asset"), key=lambda row: row["asset_no"]
    ):
        last_asset_no[row["listing_id"]] = row["asset_no"]
        known_assets.add((row["listing_id"], row["asset_path"]))
    known_areas = {
        tuple(
            value
            for column, value in row.items()
            if re.match("(region|district|locality)_code", column)
        )
        for table in ("region_dim", "district_dim", "locality_dim")
        for row in table_rows(data_dir, table)
    }
    detail_pages = sorted(
        table_rows(data_dir, "detail_pages"), key=lambda row: row["detail_id"]
    )
    galleries = {
        (row["run_id"], row["url"]): parse_gallery_urls(row["html"])
        for row in detail_pages
    }
    fetched_urls = {
        row["asset_url"]
        for row in table_rows(data_dir, "asset_fetches")
        if row["fetched_ok"]
    }
    responses_by_point = _read_geocode_responses(data_dir)

    for card in cards(data_dir):
        listing_id = card["listing_id"]
        try:
            values = _tracked_values(card)
        except (ArithmeticError, ValueError):
            continue
        version_no, stored_values = latest_versions.get(listing_id, (0, None))
        if values and values != stored_values and version_no < 32767:
            latest_versions[listing_id] = version_no + 1, [
                *values[:-1],
                values[-1] and _round_half_up(values[-1], "0.0001"),
            ]
            added_rows.append(
                ("listing_version", f"{listing_id}|{version_no + 1}", str(values[3]))
            )
        for table, codes, name in _area_candidates(
            responses_by_point.get(_parse_point(card), {"properties": {}})
        ):
            if codes not in known_areas:
                known_areas.add(codes)
                added_rows.append((table, "|".join(codes), name))
        urls = galleries.get((card["run_id"], card["detail_url"]), [])
        item_count += bool(urls)
        for url in (url for url in urls if url in fetched_urls):
            extension = next(
                (
                    extension
                    for extension in _IMAGE_EXTENSIONS
                    if url.lower().endswith(extension)
                ),
                "",
            )
            path = f"{listing_id}/{sha1(url.encode()).hexdigest()}{extension}"
            if (listing_id, path) not in known_assets and last_asset_no.get(
                listing_id, 0
            ) < 32767:
                known_assets.add((listing_id, path))
                last_asset_no[listing_id] = last_asset_no.get(listing_id, 0) + 1
                added_rows.append(
                    ("listing_asset", f"{listing_id}|{last_asset_no[listing_id]}", path)
                )

    run_numbers = [
        row["run_no"]
        for row in table_rows(data_dir, "run_history")
        if row["job_name"] == "site_crawl"
    ]
    return [
        *added_rows,
        (
            "run_history",
            f"site_crawl|{max(run_numbers, default=0) + 1}",
            str(item_count),
        ),
    ]
