"""HTTP fetch helpers for use inside Spark tasks."""

import time
from collections.abc import Callable
from http.client import HTTPException
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import Request, urlopen

# Takes a URL and returns the response body, or raises one of FETCH_ERRORS.
Fetch = Callable[[str], bytes]
FETCH_ERRORS = (OSError, ValueError, HTTPException)

# Request English pages, since room counts and areas are parsed by their English labels.
_HEADERS = {"User-Agent": "recordflow", "Accept-Language": "en"}


def http_get(url: str, pause_s: float = 2.0, timeout_s: float = 15.0) -> bytes:
    """Fetch an HTTP or HTTPS URL. Each task sleeps before every request to limit load on the site."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    time.sleep(pause_s)
    with urlopen(
        Request(quote(url, safe="%/:?#[]@!$&'()*+,;="), headers=_HEADERS),
        timeout=timeout_s,
    ) as response:
        return response.read()


def restrict_to_site(site_url: str, fetch: Fetch) -> Fetch:
    """Wrap ``fetch`` to resolve relative links against ``site_url`` and reject links to other hosts."""

    def fetch_link(link: str) -> bytes:
        url = urljoin(site_url, link.strip())
        if urlsplit(url).netloc.lower() != urlsplit(site_url).netloc.lower():
            raise ValueError(f"link leaves the site: {link}")
        return fetch(url)

    return fetch_link
