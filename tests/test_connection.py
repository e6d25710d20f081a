"""Tests for the retry policy and HTTP transport. Tokens are fake, and no socket is opened."""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
import requests
import urllib3

from signalyard.sources.connection import (
    FATAL,
    LOST,
    UNSENT,
    Response,
    Client,
    Connection,
    HttpTransport,
    RetryPolicy,
    Request,
)

REQUEST = Request("GET", "https://service.example/path")


def attempt(
    method_name: str, *outcomes: int | str | Response, retries: int = 4
) -> SimpleNamespace:
    """Record one client call against a stub that returns the given statuses, failures or responses, then HTTP 200."""
    responses = [
        (
            Response(outcome)
            if isinstance(outcome, int)
            else (
                Response(None, failure=outcome) if isinstance(outcome, str) else outcome
            )
        )
        for outcome in outcomes
    ]
    recorded = SimpleNamespace(waits=[], headers=[], scopes=[])

    def send(request: Request) -> Response:
        recorded.headers.append(request.headers)
        return responses.pop(0) if responses else Response(200)

    def get_token(scope: str) -> str:
        recorded.scopes.append(scope)
        return f"made-up-token-{len(recorded.scopes)}"

    connection = Connection(
        SimpleNamespace(send=send),
        get_token,
        quota_project="payer",
        wait=recorded.waits.append,
    )
    recorded.client = Client(connection, "logging.read", RetryPolicy(retries))
    recorded.answer = getattr(recorded.client, method_name)(REQUEST)
    return recorded


def test_reads_use_exponential_backoff_capped_at_one_minute():
    recorded = attempt("read", 503, LOST, 429, UNSENT, 500, 500, 500, 500, retries=8)
    assert recorded.answer.ok and recorded.waits == [1, 2, 4, 8, 16, 32, 60, 60]


def test_retry_after_is_respected_up_to_max_delay():
    assert attempt(
        "read", Response(429, retry_after=7), Response(429, retry_after=900)
    ).waits == [8, 60]


@pytest.mark.parametrize(
    ("script", "attempts"),
    [([500] * 5, 5), ([403], 1), ([302], 1), ([FATAL], 1), ([401, 401], 2)],
)
def test_reads_fail_on_non_retryable_errors_or_exhausted_retries(script, attempts):
    recorded = attempt("read", *script)
    assert not recorded.answer.ok and len(recorded.headers) == attempts


def test_token_is_refreshed_once_on_401_even_with_retries_disabled():
    recorded = attempt("read", 401, retries=0)
    assert recorded.answer.ok and recorded.waits == []
    assert recorded.headers[-1] == {
        "Authorization": "Bearer made-up-token-2",
        "x-goog-user-project": "payer",
    }
    assert recorded.scopes == ["https://www.googleapis.com/auth/logging.read"] * 2


def test_writes_are_retried_only_when_they_had_no_effect():
    assert attempt("write", 429, UNSENT, 401).answer.ok
    assert (
        len(attempt("write", 503).headers) == len(attempt("write", LOST).headers) == 1
    )


def test_tokens_are_redacted_from_error_messages_and_repr():
    recorded = attempt("read", Response(403, b"made-up-token-1 may not read"))
    assert recorded.client.describe(recorded.answer) == "HTTP 403: <token> may not read"
    assert "made-up" not in repr(Request("GET", "u", headers=recorded.headers[0]))


def test_endpoint_supports_path_prefix():
    connection = Connection(logging_endpoint="https://proxy.example/logs/")
    assert connection.url("logging", "/v2") == "https://proxy.example/logs/v2"


def test_http_transport_returns_response_without_following_redirects(monkeypatch):
    def fake_request(_session, _method, _url, **kwargs):
        assert kwargs["allow_redirects"] is False
        return SimpleNamespace(
            status_code=429, content=b"slow down", headers={"Retry-After": "3"}
        )

    monkeypatch.setattr(requests.Session, "request", fake_request)
    assert HttpTransport().send(REQUEST) == Response(429, b"slow down", retry_after=3)


@pytest.mark.parametrize(
    ("error", "failure"),
    [
        (
            requests.ConnectionError(
                urllib3.exceptions.MaxRetryError(
                    None, "", urllib3.exceptions.NewConnectionError(None, "")
                )
            ),
            UNSENT,
        ),
        (requests.ConnectionError(urllib3.exceptions.ProtocolError("reset")), LOST),
        (requests.ReadTimeout(), LOST),
        (requests.exceptions.SSLError("CERTIFICATE_VERIFY_FAILED"), FATAL),
    ],
)
def test_http_transport_classifies_failures(monkeypatch, error, failure):
    def raise_error(*_, **__):
        raise error

    monkeypatch.setattr(requests.Session, "request", raise_error)
    assert HttpTransport().send(REQUEST).failure == failure


def test_graph_request_uses_grpc_and_maps_errors_to_http_statuses(monkeypatch):
    class FakeRpcError(Exception):
        def code(self):
            return SimpleNamespace(name="UNAVAILABLE")

        def details(self):
            return "try later"

    grpc = MagicMock(RpcError=FakeRpcError)
    monkeypatch.setitem(sys.modules, "grpc", grpc)
    unary_unary = grpc.secure_channel.return_value.__enter__.return_value.unary_unary
    unary_unary.return_value.side_effect = [b"graph", FakeRpcError()]
    request = Request(
        "GRPC",
        "https://graph.example/Service/Method",
        b"ask",
        headers={"Authorization": "Bearer x"},
    )

    assert HttpTransport().send(request) == Response(200, b"graph")
    assert (grpc.secure_channel.call_args.args[0], unary_unary.call_args.args) == (
        "graph.example",
        ("/Service/Method",),
    )
    unary_unary.return_value.assert_called_with(
        b"ask", timeout=60, metadata=[("authorization", "Bearer x")]
    )
    assert HttpTransport().send(request) == Response(503, b"UNAVAILABLE: try later")
