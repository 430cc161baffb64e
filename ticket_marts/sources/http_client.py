"""HTTP client for Python workers. Pickled by value, so it imports nothing else from the library."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa

# A callable compatible with `urllib.request.urlopen`; supply one to add a proxy or credentials.
Opener = Callable[..., http.client.HTTPResponse]


def request_all(
    batches: Iterator[pa.RecordBatch], timeout: float, opener: Opener | None
) -> Iterator[pa.RecordBatch]:
    """Fetch each row's `url` and append `http_status`, `body` and `fault`.

    Only one response is held in memory at a time.
    """
    for batch in batches:
        for index, url in enumerate(batch["url"].to_pylist()):
            status, body, error = _get(url, timeout, opener or urllib.request.urlopen)
            yield (
                batch.slice(index, 1)
                .append_column("http_status", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
                .append_column("fault", pa.array([error], pa.string()))
            )


def _get(
    url: str, timeout: float, opener: Opener
) -> tuple[int | None, str | None, str | None]:
    if opener is urllib.request.urlopen and not url.lower().startswith(
        ("http://", "https://")
    ):
        return None, None, "not an HTTP address"
    error = None
    try:
        try:
            response = opener(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response, error = http_error, f"HTTP status {http_error.code}"
        with response:
            status = response.status
            headers = response.headers
            content = response.read()
    except (OSError, ValueError, http.client.HTTPException) as exc:
        cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
        if isinstance(cause, TimeoutError):
            return None, None, f"no reply within {timeout:g} seconds"
        return None, None, f"request failed: {cause!r}"
    charset = headers and headers.get_content_charset() or "utf-8"
    try:
        return status, content.decode(charset).removeprefix("\ufeff"), error
    except (UnicodeError, LookupError):
        return status, None, error or f"the reply is not {charset} text"
