"""How tasks reach the services: a transport, a source of access tokens, and the rules for retrying."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

# Why a request got no answer: it never left, it may have arrived, or trying again cannot help.
UNSENT = "unsent"
LOST = "lost"
FATAL = "fatal"

MAX_WAIT_SECONDS = 60
SCOPE_PREFIX = "https://www.googleapis.com/auth/"


@dataclass(frozen=True)
class Request:
    """One call. ``method`` is ``GET``, ``POST`` or ``GRPC``; ``key`` is a page's cursor or a write's request id.

    For transports that record or replay, a page names its ``scan`` by id, kind and project. ``attempt`` counts from 0.
    """

    method: str
    url: str
    body: bytes | None = None
    key: str | None = None
    timeout: float = 60
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    scan: tuple[int, str, str] | None = None
    attempt: int = 0


@dataclass(frozen=True)
class Response:
    """An HTTP ``status`` and ``body``, or no status and the kind of ``failure``."""

    status: int | None
    body: bytes = b""
    retry_after: int | None = None
    failure: str | None = None

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status < 300


class Transport(Protocol):
    """Carries requests. It is pickled into each task, reports failures as answers, and may have a ``close`` method."""

    def send(self, request: Request) -> Response: ...


class HttpTransport:
    """The live services over the ``requests`` package, and over ``grpcio`` for topology. Redirects are not followed."""

    # gRPC status codes that the retry rules tell apart, as their HTTP equivalents.
    _GRPC_STATUSES = {
        "UNAUTHENTICATED": 401,
        "RESOURCE_EXHAUSTED": 429,
        "INTERNAL": 500,
        "UNAVAILABLE": 503,
        "DEADLINE_EXCEEDED": 504,
    }

    def __init__(self, verify: bool | str = True):
        self._verify = verify
        self._session = None

    def send(self, request: Request) -> Response:
        return self._call(request) if request.method == "GRPC" else self._fetch(request)

    def _fetch(self, request: Request) -> Response:
        try:
            import requests
            import urllib3
        except ImportError as missing:
            raise ImportError(
                "reaching the live services needs the requests package"
            ) from missing

        self._session = self._session or requests.Session()
        try:
            response = self._session.request(
                request.method,
                request.url,
                data=request.body,
                headers={
                    "Accept": "application/json",
                    "Content-Type": "application/json",
                    **request.headers,
                },
                timeout=request.timeout,
                verify=self._verify,
                allow_redirects=False,
            )
        except requests.RequestException as error:
            cause = getattr(error.args[0], "reason", None) if error.args else None
            if isinstance(
                error, requests.exceptions.SSLError
            ) and "CERTIFICATE_VERIFY_FAILED" in str(error):
                failure = FATAL
            elif isinstance(
                cause,
                urllib3.exceptions.ConnectTimeoutError | urllib3.exceptions.ProxyError,
            ):
                failure = UNSENT
            else:
                failure = LOST
            return Response(None, type(error).__name__.encode(), failure=failure)
        advice = response.headers.get("Retry-After", "")
        return Response(
            response.status_code,
            response.content,
            int(advice) if advice.isdecimal() else None,
        )

    def _call(self, request: Request) -> Response:
        try:
            import grpc
        except ImportError as missing:
            raise ImportError(
                "reading live service topology needs the grpcio package"
            ) from missing

        host, _, method = request.url.removeprefix("https://").partition("/")
        metadata = [(name.lower(), value) for name, value in request.headers.items()]
        any_size = [("grpc.max_receive_message_length", -1)]
        with grpc.secure_channel(
            host, grpc.ssl_channel_credentials(), any_size
        ) as channel:
            call = channel.unary_unary(f"/{method}")
            try:
                return Response(
                    200, call(request.body, timeout=request.timeout, metadata=metadata)
                )
            except grpc.RpcError as error:
                code = error.code().name
                return Response(
                    self._GRPC_STATUSES.get(code, 400),
                    f"{code}: {error.details()}".encode(),
                )

    def close(self) -> None:
        if self._session is not None:
            self._session.close()
            self._session = None


def application_default_token(scope: str) -> str:
    """A token provider that uses the credentials which the ``google-auth`` package finds on the executor."""
    try:
        import google.auth
        import google.auth.transport.requests
    except ImportError as missing:
        raise ImportError(
            "application default credentials need the google-auth package"
        ) from missing

    credentials, _ = google.auth.default(scopes=[scope])
    credentials.refresh(google.auth.transport.requests.Request())
    return credentials.token


@dataclass(frozen=True)
class Connection:
    """Everything needed to reach the services.

    ``token_provider`` is called in each task with an OAuth scope and returns an access token; it is called again
    if the service refuses the token. Tokens thus never appear in a plan or an option. An endpoint may carry a
    path, as that of a proxy does.
    """

    transport: Transport = field(default_factory=HttpTransport)
    token_provider: Callable[[str], str] | None = field(default=None, repr=False)
    quota_project: str | None = None
    logging_endpoint: str = "https://logging.googleapis.com"
    monitoring_endpoint: str = "https://monitoring.googleapis.com"
    topology_endpoint: str = "https://apptopology.googleapis.com"
    wait: Callable[[float], None] = field(default=time.sleep, repr=False)

    def url(self, service: str, path: str) -> str:
        """The address of ``path`` at the ``logging``, ``monitoring`` or ``topology`` service."""
        return getattr(self, f"{service}_endpoint").rstrip("/") + path


def check_range(option: str, value: int, least: int, most: int | None = None) -> None:
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or value < least
        or (most is not None and value > most)
    ):
        allowed = f"from {least}" if most is None else f"from {least} to {most}"
        raise ValueError(f"{option} must be an integer {allowed}, not {value!r}")


@dataclass(frozen=True)
class RetryPolicy:
    """How often a request is retried, and how many seconds each attempt may take."""

    retries: int = 4
    timeout: int = 60

    def __post_init__(self) -> None:
        check_range("retries", self.retries, 0)
        check_range("timeout", self.timeout, 1)


class Client:
    """One task's use of a connection. ``answers`` counts all that it has received, retried ones included."""

    def __init__(self, connection: Connection, scope: str, patience: RetryPolicy):
        self.connection = connection
        self.answers = 0
        self._scope = SCOPE_PREFIX + scope
        self._patience = patience
        self._token: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if hasattr(self.connection.transport, "close"):
            self.connection.transport.close()

    def read(self, request: Request) -> Response:
        """Reading twice does no harm, so every passing failure is retried."""
        return self._send(
            request,
            lambda answer: (
                answer.status >= 500 if answer.status else answer.failure != FATAL
            ),
        )

    def write(self, request: Request) -> Response:
        """A write is retried only if it certainly had no effect; after a 5xx or a lost answer it may have."""
        return self._send(request, lambda answer: answer.failure == UNSENT)

    def describe(self, answer: Response) -> str:
        """An unwelcome answer for a report, with the access token removed should the service echo it."""
        message = answer.body.decode(errors="replace")
        message = message.replace(self._token, "<token>") if self._token else message
        heading = "no answer" if answer.status is None else f"HTTP {answer.status}"
        return f"{heading}: {message}" if message else heading

    def _send(
        self, request: Request, is_passing: Callable[[Response], bool]
    ) -> Response:
        attempts, renewed = 0, False
        while True:
            signed = replace(
                request,
                headers=self._headers(),
                timeout=self._patience.timeout,
                attempt=attempts,
            )
            answer = self.connection.transport.send(signed)
            attempts += 1
            self.answers += answer.failure != FATAL
            if answer.status == 401 and not renewed:
                self._token, renewed = None, True
            elif attempts <= self._patience.retries and (
                answer.status == 429 or is_passing(answer)
            ):
                advised = answer.status == 429 and answer.retry_after is not None
                self.connection.wait(
                    min(
                        answer.retry_after + 1 if advised else 2 ** (attempts - 1),
                        MAX_WAIT_SECONDS,
                    )
                )
            else:
                return answer

    def _headers(self) -> dict[str, str]:
        if self._token is None and self.connection.token_provider:
            self._token = self.connection.token_provider(self._scope)
        headers = {
            "Authorization": self._token and f"Bearer {self._token}",
            "x-goog-user-project": self.connection.quota_project,
        }
        return {name: value for name, value in headers.items() if value}
