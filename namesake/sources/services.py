"""Clients for the remote name search APIs. A service is any callable that takes a URL and returns a ``Reply``."""

import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, urlencode

from namesake.settings import REQUESTED_HITS, HitWindow

# The public search endpoints of the ORCID registry and the OpenAlex catalogue.
REGISTRY_ENDPOINT = "https://pub.orcid.org/v3.0/expanded-search"
AUTHORS_ENDPOINT = "https://api.openalex.org/authors"


class Reply(NamedTuple):
    """A service response. ``error_code`` is ``None`` on success, otherwise the HTTP status or ``unknown_error``."""

    body: str | None
    error_code: str | None


Service = Callable[[str], Reply]


def registry_search_url(
    name: str, window: HitWindow = REQUESTED_HITS, endpoint: str = REGISTRY_ENDPOINT
) -> str:
    return f"{endpoint}?" + urlencode(
        {"q": name, "start": window.offset, "rows": window.rows}, quote_via=quote
    )


def author_search_url(name: str, endpoint: str = AUTHORS_ENDPOINT) -> str:
    return f"{endpoint}?" + urlencode(
        {"filter": f"display_name.search:{name}"}, quote_via=quote
    )


@dataclass(frozen=True)
class HttpService:
    """Sends requests over HTTP, with an optional bearer token."""

    access_token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> Reply:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.access_token:
            request.add_unredirected_header(
                "Authorization", f"Bearer {self.access_token}"
            )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return Reply(self._text(response.read()), None)
        except urllib.error.HTTPError as error:
            return Reply(self._text(error.read()), str(error.code))

    def _text(self, body: bytes) -> str:
        """Decode the body and redact the access token, since responses are persisted and errors may echo it."""
        text = body.decode("utf-8", errors="replace")
        return (
            text.replace(self.access_token, "[access token]")
            if self.access_token
            else text
        )
