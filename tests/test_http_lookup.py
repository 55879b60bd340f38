"""The HTTP lookup client against an in-process stand-in opener (no network); tokens here are made up."""

import io
import json
import urllib.error

from meterline.functions import http_lookup


class StandInService:
    """Answers token requests and lookups; the first lookup with the first token is refused once."""

    def __init__(self):
        self.tokens = 0
        self.lookups = []

    def __call__(self, request, timeout=None):
        if request.full_url.endswith("/token"):
            self.tokens += 1
            return io.BytesIO(json.dumps({"access_token": f"made-up-token-{self.tokens}", "expires_in": 3600}).encode())
        auth = request.headers["Authorization"]
        self.lookups.append(auth)
        if auth == "Bearer made-up-token-1" and len(self.lookups) == 1:
            raise urllib.error.HTTPError(request.full_url, 401, "expired", {}, io.BytesIO(b""))
        return io.BytesIO(b"External-lookup")


def test_token_cached_and_refreshed_on_401():
    http_lookup._TOKENS.clear()
    svc = StandInService()
    lookup = http_lookup.HttpLookup("http://lookup.invalid", "http://auth.invalid/token", "id", "secret", opener=svc)
    assert lookup({"deviceId": "d1"}) == "External-lookup"
    assert lookup({"deviceId": "d2"}) == "External-lookup"
    assert svc.tokens == 2
    assert svc.lookups == ["Bearer made-up-token-1", "Bearer made-up-token-2", "Bearer made-up-token-2"]


def test_lookup_is_picklable():
    import pickle

    lookup = http_lookup.HttpLookup("http://lookup.invalid", "http://auth.invalid/token", "id", "secret")
    assert pickle.loads(pickle.dumps(lookup)).path == "/ExternalLookup"
