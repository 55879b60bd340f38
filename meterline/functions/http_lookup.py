"""A lookup callable for ``lookup_external`` that calls an HTTP service with a cached OAuth bearer token.

Each call is ``GET <base_url><path>``. The token comes from a client-credentials request to ``token_url`` and is
cached per executor process until shortly before it expires; a 401 answer refreshes it once. Transport errors
propagate, so ``lookup_external`` keeps the row with a null field. The object holds only settings, so it pickles
to the executors; the token cache is built there on first use.
"""

from __future__ import annotations

import json
import threading
import time
import urllib.error
import urllib.parse
import urllib.request

_TOKENS: dict[str, tuple[str, float]] = {}
_LOCK = threading.Lock()


class HttpLookup:
    def __init__(self, base_url: str, token_url: str, client_id: str, client_secret: str, *,
                 path: str = "/ExternalLookup", scope: str | None = None, timeout_s: float = 1.0,
                 refresh_margin_s: float = 30.0, opener=None):
        self.base_url = base_url.rstrip("/")
        self.path = path
        self.token_url = token_url
        self.client_id = client_id
        self.client_secret = client_secret
        self.scope = scope
        self.timeout_s = timeout_s
        self.refresh_margin_s = refresh_margin_s
        self.opener = opener

    def _open(self, request):
        opener = self.opener or urllib.request.urlopen
        return opener(request, timeout=self.timeout_s)

    def _token(self, force: bool = False) -> str:
        key = f"{self.token_url}|{self.client_id}"
        with _LOCK:
            cached = _TOKENS.get(key)
            if cached and not force and cached[1] > time.monotonic():
                return cached[0]
            form = {"grant_type": "client_credentials", "client_id": self.client_id,
                    "client_secret": self.client_secret}
            if self.scope:
                form["scope"] = self.scope
            req = urllib.request.Request(self.token_url, data=urllib.parse.urlencode(form).encode(), method="POST")
            with self._open(req) as resp:
                body = json.loads(resp.read().decode("utf-8"))
            token = body["access_token"]
            expires = float(body.get("expires_in", 300))
            _TOKENS[key] = (token, time.monotonic() + max(0.0, expires - self.refresh_margin_s))
            return token

    def __call__(self, row: dict) -> str:
        for attempt in (0, 1):
            req = urllib.request.Request(self.base_url + self.path, method="GET",
                                         headers={"Authorization": f"Bearer {self._token(force=attempt == 1)}"})
            try:
                with self._open(req) as resp:
                    return resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                if err.code == 401 and attempt == 0:
                    continue
                # The status code is not checked beyond a token refresh: the body is the answer.
                return err.read().decode("utf-8")
        raise RuntimeError("unreachable")
