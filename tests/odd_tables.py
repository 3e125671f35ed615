"""Generate small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed.

Keys are skewed: a third of the rows share one listing, job, run, point or image. Values are sampled
from short lists, so ties, duplicates and boundary values are common.
"""

import json
import math
import random
from datetime import datetime, timedelta
from hashlib import sha1
from pathlib import Path

from tests.support import after, write_tables

LISTINGS = [
    "",
    "A",
    "a",
    "ñ-1",
    "😀",
    "￮",
    "full",
    "nearly-full",
    *(f"L{index}" for index in range(24)),
]
POINTS = [
    *((x / 400, y / 400) for x in range(-1, 9) for y in range(5)),
    *[
        (None, None),
        (0.003, None),
        (None, 0.003),
        (math.inf, 0.001),
        (0.001, -math.inf),
        (200.0, 95.0),
    ],
    *[
        (179.9999, 10.0),
        (-179.9999, 10.0),
        (0.0, 89.9999),
        (180.0, 89.9999),
        (1e300, 0.001),
    ],
]
URLS = [
    *(f"https://img.example/{index}.jpg" for index in range(12)),
    *(
        f"https://img.example/{name}"
        for name in [
            "a.JPG",
            "a.jpg?w=640",
            "b",
            "c.weird",
            "ñ d.webp",
            "e.tiff",
            ".png",
        ]
    ),
    "",
]
TRACKED_CHOICES = {
    "deal_type": ["For Sale"] * 4 + ["For Rent", None],
    "title": ["Café view", "Café  VIEW ", "café view", "Plot", "", " ", None],
    "property_type": ["House"] * 4 + ["Land", None],
    "price": [100, 100, 95, 96, 90, 1, 0, -5, 100_000, 2**31, 2**53, None],
    "currency": ["USD"] * 4 + ["PYG", None],
    "rooms_total": [3, 3, None, 32767],
    "rooms_bed": [2, 2, None, -32768],
    "rooms_bath": [1, 1, None],
    "living_area": ["10", "10", "10", "0.5", "0", "99999999.9999", None],
}
UNSTORABLE_CHOICES = {
    "rooms_total": [32768],
    "rooms_bed": [-32769],
    "living_area": ["10.00001", "10.00005", "99999999.99994", "99999999.99995"],
}
TEXT_CHOICES = {
    "price_text": [
        *["USD 120,000", "USD 110,000", "₲ 1,500,000"] * 12,
        *[
            "₲ 1500.50",
            "Gs. 900",
            "2.5 USD",
            "-500 ₲",
            "1.500.000 Gs",
            "abc",
            "",
            ".",
            "7.",
            "１２ $",
            None,
        ],
        *[
            "9223372036854775807.49",
            "9223372036854775807.5",
            "9" * 60,
            "0" * 60 + "1",
            "0.4" + "9" * 60,
        ],
    ],
    "rooms_total_text": ["3"] * 40
    + [None, " +3\t", "-2", "3.5", "2+", "40000", "", "３", "9" * 30],
    "rooms_bed_text": ["2"] * 20 + [None, "32767", "-32768", "32768"],
    "rooms_bath_text": ["1"] * 5 + [None],
    "living_area_text": ["140"] * 30
    + [None, "140 m2", "10.00001", "10.000000", "99999999.99995", "m", "1.2.3"],
}
COORDINATE_TEXTS = [
    None,
    "",
    " 0.0025 ",
    "0,5",
    "north",
    "1e400",
    "2.5e-3",
    "+.5",
    "NaN",
    "1d",
    "0x1p3",
]


def square(x: float, y: float, size: float) -> list[list[float]]:
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def card_html(
    listing_id, price_text="USD 100", lng_text=None, lat_text=None, **texts
) -> str:
    """Render a listing card using the source site's HTML markup."""
    icons = {
        "rooms_total_text": "Total Rooms:",
        "rooms_bed_text": "Bedrooms:",
        "living_area_text": "Living SqM:",
    }
    geo_attrs = "".join(
        f' data-{axis}="{text}"'
        for axis, text in (("lng", lng_text), ("lat", lat_text))
        if text is not None
    )
    price_html = f'<span class="gallery-price-main"><a href="/offer/{listing_id}">{price_text}</a></span>'
    return "".join(
        [
            '<div class="gallery-item-container"'
            + ("" if listing_id is None else f' id="{listing_id}"')
            + ">",
            '<div class="badge card-trans-type">For Sale</div>',
            '<div class="gallery-title"><a title="Nice &amp; quiet">Nice</a></div>',
            price_html if price_text else "",
            '<div class="gallery-icons">',
            *(
                f'<img data-original-title="{label}"><span class="gallery-attr-item-value">{texts[field]}</span>'
                for field, label in icons.items()
                if texts.get(field) is not None
            ),
            f"</div><i{geo_attrs}></i><p>Save for later</div>",
        ]
    )


def gallery_html(*urls: str | None) -> str:
    images = ("<img>" if url is None else f'<img data-medium="{url}">' for url in urls)
    return "".join(
        f'<div class="sp-image-container wide">{image}</div>' for image in images
    )


def geocode_response_body(
    region="01", district="01", locality="001", name="Mill", kind="MultiPolygon"
) -> str:
    properties = {
        "dpto": region,
        "dpto_desc": name,
        "distrito": district,
        "dist_desc": name,
    }
    properties |= {"barloc": locality, "barloc_desc": name, "cod_post": "0101"}
    rings = [square(0, 0, 1)]
    geometry = kind and {
        "type": kind,
        "coordinates": [rings] if kind == "MultiPolygon" else rings,
    }
    return json.dumps({"properties": properties, "geometry": geometry})


class _EdgeCaseGenerator(random.Random):
    def mostly_first(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def listing(self, nullable: bool = True):
        return self.mostly_first(
            ["promoted", *LISTINGS, *[None, "unstored"] * nullable]
        )

    def point(self) -> dict:
        return dict(
            zip(
                ("lng", "lat"),
                self.mostly_first([(0.0025, 0.0025), *POINTS]),
                strict=True,
            )
        )

    def codes(self) -> dict:
        codes = self.mostly_first(["01", "01", "02", "", None]), self.choice(
            ["01", "01", "01", "09", None]
        )
        locality = self.mostly_first(["000", "001", "002", "010", "404", "nil", None])
        return {
            "region_code": codes[0],
            "district_code": codes[1],
            "locality_code": locality,
        }

    def crawl_time(self) -> datetime:
        day = self.choice([0, 0, 0, 7, 15, 30, 45])
        return after(
            days=day,
            minutes=self.choice([0, 10, 30, 60, 200]),
            microseconds=self.choice([0, 0, 1]),
        )

    def stored_time(self) -> datetime | None:
        return self.choice(
            [
                None,
                *(
                    datetime(2023, month, day)
                    for month in (1, 4, 5, 9, 11, 12)
                    for day in (1, 20)
                ),
            ]
        )

    def drifting(
        self, states: dict, listing_id: str | None, extra_choices: dict
    ) -> dict:
        """Return the listing's tracked values, randomly resetting them or updating one column in `states`."""
        state = states.setdefault(
            listing_id,
            {column: values[0] for column, values in TRACKED_CHOICES.items()},
        )
        if self.random() < 0.15:
            state.update(
                {column: values[0] for column, values in TRACKED_CHOICES.items()}
            )
        if self.random() < 0.6:
            column = self.choice([*TRACKED_CHOICES, "price", "price", "price"])
            state[column] = self.choice(
                TRACKED_CHOICES[column] + extra_choices.get(column, [])
            )
        return {
            "listing_id": listing_id,
            **state,
            "detail_url": self.choice(["/a", "/a", "/A", "", None]),
        }

    def card_texts(self) -> dict:
        point = {
            f"{axis}_text": None if value is None else repr(value)
            for axis, value in self.point().items()
        }
        if self.random() < 0.15:
            point["lng_text"] = self.choice(COORDINATE_TEXTS)
        return {
            column: self.choice(values) for column, values in TEXT_CHOICES.items()
        } | point

    def delivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        """Assign IDs, duplicate some rows and shuffle them to simulate unordered, at-least-once delivery."""
        rows = [row | {id_column: row_id} for row_id, row in enumerate(rows, -3)]
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def page(self, html: str) -> str | None:
        return self.choice(
            [html] * 7
            + [html[: html.rfind(">", 0, len(html) // 2) + 1], "<h1>Busy</h1>", None]
        )

    def search_pages(self) -> list[dict]:
        def render_cards() -> str:
            listing_ids = ["promoted", *self.choices([*LISTINGS, None], k=3)]
            return "".join(
                card_html(listing_id, **self.card_texts()) for listing_id in listing_ids
            )

        return [
            {
                "run_id": self.mostly_first([1, 2, 3]),
                "page_no": self.mostly_first([1, 0, -1, 2, 3, 4, 6, 9, 2**31 - 1]),
                "observed_at": self.crawl_time(),
                "html": self.page(render_cards()),
            }
            for _ in range(60)
        ]

    def detail_pages(self) -> list[dict]:
        return [
            {
                "run_id": self.choice([1, 2, 3]),
                "url": f"/offer/{self.listing()}",
                "html": self.page(
                    gallery_html(*self.choices([*URLS, None], k=self.randrange(6)))
                ),
            }
            for _ in range(160)
        ]

    def listing_cards(self) -> list[dict]:
        return [
            {
                "listing_id": self.listing(),
                "price_present": self.random() < 0.95,
                **self.card_texts(),
            }
            for _ in range(400)
        ]

    def listing_records(self, states: dict) -> list[dict]:
        delays = [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(days=40),
        ]
        return [
            {
                **self.drifting(states, self.listing(), UNSTORABLE_CHOICES),
                **self.point(),
                "run_id": self.mostly_first(range(1, 12)),
                "job_name": self.mostly_first(["north", "North", "south", "new"]),
                "page_no": self.randrange(3),
                "card_pos": self.randrange(2),
                "observed_at": (observed_at := self.crawl_time()),
                "received_at": observed_at + self.mostly_first(delays),
                "asset_urls": self.choice(
                    [None, *[self.choices([*URLS, None], k=self.randrange(5))] * 5]
                ),
            }
            for _ in range(600)
        ]

    def geocode_responses(self) -> list[dict]:
        def make_body() -> str | None:
            name = self.choice(["Mill", " MILL", "Ñandú", "", None])
            text = geocode_response_body(
                *self.codes().values(),
                name,
                self.mostly_first(["MultiPolygon", "Polygon", None]),
            )
            return self.choice(
                [text] * 12
                + [
                    text[:-9],
                    text + "x",
                    f"[{text}]",
                    "<html>",
                    '{"properties":1}',
                    None,
                ]
            )

        points = (self.point() for _ in range(160))
        return [
            {**point, "body": make_body()}
            for point in points
            if None not in point.values()
        ]

    def asset_fetches(self) -> list[dict]:
        return [
            {
                "run_id": self.mostly_first(range(1, 8)),
                "listing_id": self.listing(),
                "asset_pos": self.randrange(3),
                "asset_url": self.mostly_first(URLS),
                "requested_at": self.crawl_time(),
                "fetched_at": self.choice([None, *[self.crawl_time()] * 5]),
                "fetched_ok": self.choice([True, True, True, False, None]),
                "checksum": self.mostly_first(
                    ["logo", None, *(f"picture-{index}" for index in range(900))]
                ),
            }
            for _ in range(600)
        ]

    def numbers(self, count: int) -> list[tuple[str, int]]:
        keys = [(self.listing(False), self.randrange(0, 90)) for _ in range(count)]
        return sorted({*keys, ("full", 32767), ("nearly-full", 32765)})

    def listing_version(self, states: dict) -> list[dict]:
        return [
            {"version_no": version_no, "created_at": self.stored_time()}
            | self.drifting(states, listing_id, {})
            | self.point()
            | self.codes()
            for listing_id, version_no in [
                *self.numbers(200),
                *((f"single-{index}", 1) for index in range(80)),
            ]
        ]

    def listing_asset(self) -> list[dict]:
        return [
            {
                "listing_id": listing_id,
                "asset_no": asset_no,
                "asset_path": self.choice(
                    [
                        None,
                        *(
                            f"{listing_id}/{sha1(u.encode()).hexdigest()}.jpg"
                            for u in URLS[:6]
                        ),
                    ]
                ),
                "created_at": self.stored_time(),
            }
            for listing_id, asset_no in [*self.numbers(120), ("versionless", 1)]
        ]

    def run_history(self) -> list[dict]:
        keys = {
            (
                self.mostly_first(["north", "south", "site_crawl", ""]),
                self.randrange(80),
            )
            for _ in range(150)
        }
        return [
            {
                "job_name": job_name,
                "run_no": run_no,
                "items_ok": self.choice([None, 0, 49, 50, 100, 100, 101, 2**31 - 1]),
                "finish_reason": self.choice(
                    ["finished"] * 4 + ["Finished", "shutdown", None]
                ),
                "started_at": self.choice(
                    [
                        None,
                        *[after(days=4 * run_no, microseconds=self.randrange(2))] * 6,
                    ]
                ),
                "finished_at": self.choice(
                    [None, after(days=4 * run_no + self.randrange(6))]
                ),
            }
            for job_name, run_no in sorted(keys)
        ]


def _make_localities() -> list[dict]:
    """Build localities: grid cells, an overlapping multipolygon with a hole, a circle and degenerate geometries."""
    grid = {
        f"0{row}{column}": [[[[x / 200, y / 200] for x, y in square(column, row, 1)]]]
        for row in range(2)
        for column in range(7)
    }
    circle = [
        [0.01 + 0.004 * math.cos(step / 100), 0.005 + 0.004 * math.sin(step / 100)]
        for step in range(628)
    ]
    edge_cases = {
        "holed": [
            [square(-0.004, -0.004, 0.012), square(0.001, 0.001, 0.003)[::-1]],
            [square(150, 5, 29.99995)],
        ],
        "circle": [[[*circle, circle[0]]]],
        "flat": [[[[0.0, 0.0], [0.0, 0.0], [0.02, 0.0], [0.0, 0.0]]]],
        "empty": [],
        "hollow": [[], [[]]],
        "nil": None,
    }
    return [
        {
            "region_code": "01",
            "district_code": "01",
            "locality_code": code,
            "boundary": boundary,
        }
        | (
            {}
            if code == "001"
            else {"locality_name": "Mill", "postal_code": f"01{code}"}
        )
        for code, boundary in (grid | edge_cases).items()
    ] + [{"region_code": "07", "district_code": "07", "locality_code": "007"}]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator, states = _EdgeCaseGenerator(seed), {}
    return write_tables(
        output_dir,
        listing_version=generator.listing_version(states),
        listing_asset=generator.listing_asset(),
        run_history=generator.run_history(),
        region_dim=[
            {"region_code": "01", "region_name": "Mill"},
            {"region_code": "1"},
            {"region_code": ""},
        ],
        district_dim=[
            {"region_code": code, "district_code": "01", "district_name": "ÑANDÚ"}
            for code in ("01", "03")
        ],
        locality_dim=_make_localities(),
        search_pages=generator.delivered("snapshot_id", generator.search_pages()),
        detail_pages=generator.delivered("detail_id", generator.detail_pages()),
        listing_cards=generator.delivered("card_id", generator.listing_cards()),
        listing_records=generator.delivered(
            "record_id", generator.listing_records(states)
        ),
        geocode_responses=generator.delivered(
            "response_id", generator.geocode_responses()
        ),
        asset_fetches=generator.delivered("fetch_id", generator.asset_fetches()),
    )
